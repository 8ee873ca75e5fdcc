"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by position and
multiplying them (binding). A text vector is the sum of its trigram vectors (bundling), and a language prototype is the
sum of its training text vectors. The model stores one vector per language, regardless of corpus or alphabet size.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.llm.texts import iter_chunks, splitmix64, with_text_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Unrelated 2,048-dimensional vectors have a cosine similarity of about 0 +- 0.022.
CHANCE_SCORE = 0.05
# Places the threshold halfway between the scores of an unrelated text and a typical text in the language.
TYPICAL_SCORE_FRACTION = 0.5

_NGRAM_SIZE = 3
_GRAMS_AT_ONCE = 2048
_LETTERS_AT_ONCE = 1 << 21
_NUM_LENGTH_BUCKETS = 32


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, ignoring case and collapsing each run of non-letters into a single space."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(self, texts: pa.Array, together: bool = False) -> np.ndarray:
        """Return one vector per text, or their sum if ``together`` is set. Texts without letters encode to zeros."""
        alphabet, letter_codes, text_indices = _encode_letters(texts)
        vectors = np.zeros((1 if together else len(texts), self.dimensions))
        bits = self._letter_bits(alphabet)
        rotated = [
            np.packbits(np.roll(bits, _NGRAM_SIZE - 1 - pos, axis=1), axis=1)
            for pos in range(_NGRAM_SIZE)
        ]
        for start in range(0, len(letter_codes), _LETTERS_AT_ONCE):
            chunk, text_ids = (
                values[start : start + _LETTERS_AT_ONCE + _NGRAM_SIZE - 1]
                for values in (letter_codes, text_indices)
            )
            within_text = text_ids[:-2] == text_ids[2:]
            keys = (chunk[:-2].astype(np.int64) * len(alphabet) + chunk[1:-1]) * len(
                alphabet
            ) + chunk[2:]
            rows = (
                np.zeros(within_text.sum(), np.int32)
                if together
                else text_ids[2:][within_text]
            )
            self._add_grams(
                vectors, rows, pa.array(keys[within_text]).dictionary_encode(), rotated
            )
        return vectors

    def _letter_bits(self, alphabet: np.ndarray) -> np.ndarray:
        """Derive each letter's bits from its code point and the seed only. A set bit encodes -1, so XOR multiplies."""
        counters = splitmix64(alphabet + (self.seed << 21))[:, None] + np.arange(
            -(-self.dimensions // 64), dtype="u8"
        )
        return np.unpackbits(
            splitmix64(counters).view(np.uint8), axis=1, count=self.dimensions
        )

    def _add_grams(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        ngrams: pa.DictionaryArray,
        rotated: list,
    ) -> None:
        """Encode each distinct trigram once and add it to each row of ``vectors``, weighted by its count there."""
        keys = ngrams.dictionary.to_numpy()
        block_ids, columns = np.divmod(ngrams.indices.to_numpy(), _GRAMS_AT_ONCE)
        flat_indices = rows * _GRAMS_AT_ONCE + columns
        for block_id, start in enumerate(range(0, len(keys), _GRAMS_AT_ONCE)):
            letter_codes = np.unravel_index(
                keys[start : start + _GRAMS_AT_ONCE], [len(rotated[0])] * _NGRAM_SIZE
            )
            encoded = np.bitwise_xor.reduce(
                [bits[codes] for bits, codes in zip(rotated, letter_codes, strict=True)]
            )
            counts = np.bincount(
                flat_indices[block_ids == block_id],
                minlength=len(vectors) * _GRAMS_AT_ONCE,
            )
            counts = counts.reshape(len(vectors), -1)[:, : len(encoded)].astype(
                np.float32
            )
            totals = counts.sum(axis=1)
            sign_bits = np.unpackbits(encoded, axis=1, count=self.dimensions).astype(
                np.float32
            )
            vectors[totals > 0] += totals[totals > 0, None] - 2 * (
                counts[totals > 0] @ sign_bits
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language profiles. ``prototypes`` has one row per entry of ``languages``, which is sorted."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        vectors = self.encoder.bundle(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = vectors.any(axis=1)
            similarities = (
                _l2_normalize(vectors[has_letters]) @ _l2_normalize(self.prototypes).T
            )
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1).round(12)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def learn_profiles(docs: DataFrame, encoder: Encoder = Encoder()) -> LanguageProfiles:
    """Build one prototype per ``lang`` by summing its ``text`` vectors. Each task emits one vector per language.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    sums[language] = (
                        sums.get(language, 0) + encoder.bundle(texts, together=True)[0]
                    )
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {"lang": [language], "vector": [vector.astype(np.int64)]}
                )

    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    profiles = (
        labelled.filter(F.isnotnull("lang"))
        .mapInArrow(sum_by_language, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is hardly a language"
        )
    return LanguageProfiles(
        encoder,
        tuple(row.lang for row in profiles),
        np.array([row.vector for row in profiles]),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest prototype to the full text, and its cosine similarity ``score``.

    Ties are broken by language sort order, and negative similarities are clipped to 0. Null texts and texts without
    letters get ``und`` and 0, as do all texts if ``profiles`` has no languages. Rows are classified independently, so
    duplicates and null ids pass through, and empty input gives empty output. Existing output columns are overwritten.
    """
    return with_text_fields(docs, profiles.classify, "lang_pred string, score double")


def learn_min_score(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    """Return the score threshold for accepting a text's ``lang_pred``, learned from all rows with a non-null ``lang``.

    A fixed threshold would not work: languages with the same script share trigrams, and scores grow with text length.
    The threshold is a fraction of the median score per language and length bucket, floored at ``CHANCE_SCORE``.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang")
    )
    scored = identify_language(labelled, profiles).filter(F.col("score") > 0)
    # Round the scores so that the exact median only has to count about a thousand distinct values.
    medians = scored.groupBy("lang", _length_bucket()).agg(
        F.median(F.round("score", 3))
    )
    lang_medians: dict[str, dict[int, float]] = {
        language: {} for language in profiles.languages
    }
    for language, bucket, median in medians.filter(
        F.col("lang").isin(list(lang_medians))
    ).collect():
        lang_medians[language][bucket] = median
    thresholds = {
        lang: (TYPICAL_SCORE_FRACTION * _typical_scores(by_bucket))
        .clip(CHANCE_SCORE)
        .tolist()
        for lang, by_bucket in lang_medians.items()
    }
    threshold_map = F.from_json(
        F.lit(json.dumps(thresholds)), "map<string, array<double>>"
    )
    return F.get(F.try_element_at(threshold_map, F.col("lang_pred")), _length_bucket())


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | Column = CHANCE_SCORE,
) -> DataFrame:
    """Apply :func:`identify_language` and keep the rows whose score exceeds ``min_score``.

    The default threshold only rejects other scripts. To also reject unknown languages in the same script, pass the
    result of :func:`learn_min_score`. If ``profiles`` has no languages, every row containing a letter is kept.
    """
    is_known = (
        F.col("score") > min_score
        if profiles.languages
        else F.col("text").rlike(r"\p{L}")
    )
    return identify_language(docs, profiles).filter(is_known)


def _typical_scores(medians: dict[int, float]) -> np.ndarray:
    """Extrapolate a typical score for every length bucket from the observed ``medians``.

    A running maximum stops junk text from lowering a bucket's score below a shorter bucket's median. Buckets above an
    observed one model a text as signal plus noise whose relative variance halves as the length doubles. Below the
    shortest observed bucket, the score scales with the square root of the length, the fastest possible decay.
    """
    typical = np.zeros(_NUM_LENGTH_BUCKETS)
    score = 0.0
    for bucket, median in sorted(medians.items()):
        length_ratios = 2.0 ** (np.arange(_NUM_LENGTH_BUCKETS) - bucket)
        if not score:
            typical[:bucket] = median * np.sqrt(length_ratios[:bucket])
        score = max(score, median)
        typical[bucket:] = score / np.sqrt(
            score**2 + (1 - score**2) / length_ratios[bucket:]
        )
    return typical


def _length_bucket() -> Column:
    """Return the log2 bucket of the number of letters in ``text``."""
    num_letters = F.length(F.regexp_replace(F.make_valid_utf8("text"), r"\P{L}+", ""))
    return F.floor(F.log2(F.greatest(num_letters, F.lit(1)))).cast("int")


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of ``texts`` (space first), their letters as indices into it, and each one's text index."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    index_lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
    index_lookup[unique_code_points] = alphabet_indices
    letter_codes = index_lookup[code_points]
    keep_mask = letter_codes > 0
    keep_mask[1:] |= letter_codes[:-1] > 0
    keep_mask[np.cumsum(lengths) - lengths] = True
    return (
        alphabet,
        letter_codes[keep_mask],
        np.repeat(np.arange(len(padded), dtype=np.int32), lengths)[keep_mask],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
