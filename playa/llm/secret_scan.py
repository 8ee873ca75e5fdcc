"""Secret detection: a high-recall regex finds candidates, and a random forest filters out false positives.

The scan uses only built-in Spark functions and requires no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.llm.forest import MAX_TRAINING_EXAMPLES, Forest, train_forest

# Matches a value of 8 or more characters after : or =, or any sequence of 16 or more token characters.
CANDIDATE = (
    r"(?<![\w+/-])(?:"
    r"""(?=[^\s"'<>,;/=][^\s"'<>,;]{7})(?<=[:=][ \t]{0,2}["']?)[^\s"'<>,;]++"""
    r"|[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+(?:={1,2}+(?![\w\"']))?)"
)
CONTEXT_CHARS = 48
DICTIONARY_WORDS = 1000

# Context keywords that indicate a credential, and those that indicate a harmless value resembling one.
_SECRET_WORDS = "auth|authorization|bearer|credentials?|key|apikey|pass|passphrase|passwd|password|pwd|secret|token"
_HARMLESS_WORDS = (
    "build|card|checksum|commit|digest|dummy|etag|example|fake|fingerprint|hash|id|integrity|md5|order|placeholder|"
    r"public|revision|sample|sha\d*|uuid|version"
)
# Documented provider-specific token prefixes.
_TOKEN_PREFIXES = (
    "AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abps]-"
)
# Path patterns for real configuration, examples with dummy values, and generated checksum files.
_SETTINGS_PATH = r"(?i)\.env\b|config|credential|deploy|secret|settings"
_EXAMPLE_PATH = r"(?i)(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|tests?)(?![a-z])"
_CHECKSUM_PATH = r"(?i)lock\b|\.sum\b|manifest"

_CANDIDATES_PER_BLOCK = 64
# Candidates are at least 8 characters long, so a context window spans at most this many adjacent candidates.
_NEIGHBOURS = -(-CONTEXT_CHARS // 8)


@dataclass(frozen=True)
class SecretFilter:
    dictionary: tuple[str, ...]
    forest: Forest


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per ``CANDIDATE`` match in the full ``text``, with the document's ``doc_id`` and ``path``.

    Each row has the zero-based ``start`` offset, the ``value``, and ``CONTEXT_CHARS`` characters of context ``before``
    and ``after`` it. The context includes other candidates, because a long key name is itself a candidate.
    """
    block_size = _CANDIDATES_PER_BLOCK
    overlap = _NEIGHBOURS
    text = F.make_valid_utf8("text")
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), 0)
    gaps = F.split(text, CANDIDATE)
    # Build contexts from short fragments, because each substring call would rescan the text from the start.
    tails_expr = f"""concat(array_repeat('', {overlap}),
        transform(values, (value, i) -> right(concat(gaps[i], value), {CONTEXT_CHARS})))"""
    heads_expr = f"transform(values, (value, i) -> left(concat(value, gaps[i + 1]), {CONTEXT_CHARS}))"
    # Offsets are prefix sums of lengths. Summing in blocks keeps this fast for texts with many candidates.
    blocks_expr = f"""inline(transform(sequence(0, greatest(size(values) - 1, 0), {block_size}), first -> struct(
        aggregate(slice(steps, 1, first), 0, (total, step) -> total + step) AS offset,
        slice(steps, first + 1, {block_size}) AS steps,
        slice(values, first + 1, {block_size}) AS values,
        slice(tails, first + 1, {block_size + overlap}) AS tails,
        slice(heads, first + 2, {block_size + overlap}) AS heads,
        slice(gaps, first + 1, {block_size} + 1) AS gaps)))"""
    candidates_expr = f"""inline(transform(values, (value, i) -> struct(
        aggregate(slice(steps, 1, i), offset, (total, step) -> total + step) + length(gaps[i]) AS start,
        value AS value,
        right(concat_ws('', slice(tails, i + 1, {overlap}), gaps[i]), {CONTEXT_CHARS}) AS before,
        left(concat_ws('', gaps[i + 1], slice(heads, i + 1, {overlap})), {CONTEXT_CHARS}) AS after)))"""
    return (
        docs.select("doc_id", "path", values.alias("values"), gaps.alias("gaps"))
        .withColumn(
            "steps",
            F.expr("transform(values, (value, i) -> length(gaps[i]) + length(value))"),
        )
        .withColumns({"tails": F.expr(tails_expr), "heads": F.expr(heads_expr)})
        .selectExpr("doc_id", "path", blocks_expr)
        .selectExpr("doc_id", "path", candidates_expr)
    )


def train_filter(
    labelled: DataFrame, max_examples: int = MAX_TRAINING_EXAMPLES
) -> SecretFilter:
    """Train a false-positive filter on :func:`find_candidates` rows labelled with ``is_secret``.

    The dictionary holds the most frequent words in all contexts and in false-positive values. The forest is trained on
    at most ``max_examples`` rows and ignores null labels. With no labels at all, it filters out nothing.
    """
    text = F.concat_ws(
        " ", "before", F.when(~F.col("is_secret"), F.col("value")), "after"
    )
    words = labelled.select(
        F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z][a-z]{2,11}"), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    dictionary = tuple(
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word").take(DICTIONARY_WORDS)
    )
    features = _features(dictionary)
    examples = labelled.select(
        *(feature.alias(name) for name, feature in features.items()), "is_secret"
    )
    return SecretFilter(
        dictionary,
        train_forest(examples, list(features), "is_secret", most_examples=max_examples),
    )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, min_score: float = 0.5
) -> DataFrame:
    """Return the candidates in ``docs`` (``doc_id``, ``path``, ``text``) that score at least ``min_score``.

    Each finding has ``doc_id``, ``start``, ``length``, ``score`` (the fraction of trees voting for it) and a SHA-256
    ``fingerprint`` instead of the secret itself. Null or empty texts have no findings, null paths are treated as empty,
    and null ids are preserved. Duplicate rows are each reported. Other columns are ignored, and empty input returns
    no rows.
    """
    features = F.struct(
        *(
            value.cast("double").alias(name)
            for name, value in _features(model.dictionary).items()
        )
    )
    # Generators block pushdown of the score filter, which would inline the features into every node of every tree.
    with_features = find_candidates(docs).select(
        "doc_id", "start", "value", F.inline(F.array(features))
    )
    scored = with_features.select(
        "doc_id",
        "start",
        "value",
        F.explode(F.array(model.forest.vote())).alias("score"),
    )
    return scored.filter(F.col("score") >= min_score).select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        "score",
        F.sha2("value", 256).alias("fingerprint"),
    )


def _features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = F.col("value"), F.length("value")
    path, before, after = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("path", "before", "after")
    )

    def match_rate(pattern: str) -> Column:
        return F.try_divide(F.regexp_count(value, F.lit(pattern)), length)

    def has_keyword(context: Column, keywords: str, suffix_pattern: str = "") -> Column:
        return context.rlike(
            rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{keywords})(?![a-z]){suffix_pattern}"
        )

    unmatched_length = F.length(
        F.regexp_replace(F.lower(value), _any_word(dictionary), "")
    )
    return {
        "chars": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "doubled_chars": match_rate(r"(.)(?=\1)"),
        "digit_share": match_rate("[0-9]"),
        "upper_share": match_rate("[A-Z]"),
        "symbol_share": match_rate(r"[^\p{L}0-9]"),
        "has_token_prefix": value.rlike(rf"\A(?:{_TOKEN_PREFIXES})"),
        "dictionary_coverage": 1 - F.try_divide(unmatched_length, length),
        "in_settings": path.rlike(_SETTINGS_PATH),
        "in_examples": path.rlike(_EXAMPLE_PATH),
        "in_checksums": path.rlike(_CHECKSUM_PATH),
        "is_assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "named_secret": has_keyword(before, _SECRET_WORDS, r"\W*\z"),
        "named_harmless": has_keyword(before, _HARMLESS_WORDS, r"\W*\z"),
        "qualified_harmless": has_keyword(
            before, _HARMLESS_WORDS, r"[\W_]*[A-Za-z]+\W*\z"
        ),
        "secret_word_before": has_keyword(before, _SECRET_WORDS),
        "harmless_word_near": has_keyword(before, _HARMLESS_WORDS)
        | has_keyword(after, _HARMLESS_WORDS),
    }


def _any_word(dictionary: Sequence[str]) -> str:
    """Build a longest-match regex for the dictionary words, grouped by first letter to reduce backtracking."""
    sorted_words = sorted(dictionary, key=lambda word: (word[0], -len(word)))
    branches = [
        re.escape(first_letter)
        + "(?:"
        + "|".join(re.escape(word[1:]) for word in words)
        + ")"
        for first_letter, words in groupby(sorted_words, key=lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"
