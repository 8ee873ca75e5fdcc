"""Exact word, character and line counts over each document's full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playa.llm.texts import split_words, with_text_fields

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_upper_words",
    "n_letterless_words",
)

_SYMBOL = "[#*$%&|<>]"
_SHORT_WORD_CHARS = 3
# Pairing codes at each of these offsets doubles the n-gram length, from single words to 8-grams.
_WINDOW_STEPS = (1, 2, 4)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, replacing any with the same names. All counts are 0 for a null text.

    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated 8-grams, including
    the first occurrence. Short words have at most three characters.
    """
    return with_text_fields(
        docs, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(word_values)][words.bounds])

    def lookup_and_sum(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    word_lengths = pc.utf8_length(words.vocabulary)
    text_word_pairs = _encode_pairs(words.text_no, words.codes)
    n_lines, n_distinct_lines = _line_counts(texts)
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": lookup_and_sum(word_lengths),
        "n_symbols": lookup_and_sum(
            pc.count_substring_regex(words.vocabulary, _SYMBOL)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_per_text(
            _in_repeated_window(text_word_pairs.indices.to_numpy())
        ),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_text(text_word_pairs, len(texts)),
        "n_short_words": lookup_and_sum(pc.less_equal(word_lengths, _SHORT_WORD_CHARS)),
        "n_upper_words": lookup_and_sum(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": lookup_and_sum(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in STATISTICS], STATISTICS
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the element-wise pairs of two arrays of 31-bit codes."""
    return pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()


def _count_distinct_per_text(pairs: pa.DictionaryArray, text_count: int) -> np.ndarray:
    return np.bincount(pairs.dictionary.to_numpy() >> 32, minlength=text_count)


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated 8-gram.

    Texts never share codes, so an n-gram that crosses a text boundary cannot repeat.
    """
    ngram_codes = codes
    for step in _WINDOW_STEPS:
        ngram_codes = _encode_pairs(
            ngram_codes[:-step], ngram_codes[step:]
        ).indices.to_numpy()
    starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    mask = np.zeros(len(codes), bool)
    for offset in range(sum(_WINDOW_STEPS) + 1):
        mask[starts + offset] = True
    return mask


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return np.bincount(text_idx, minlength=len(texts)), _count_distinct_per_text(
        _encode_pairs(text_idx, codes), len(texts)
    )
