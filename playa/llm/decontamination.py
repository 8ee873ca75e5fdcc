"""Detect benchmark contamination in documents with word-level fuzzy matching.

An item with a budget of ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole principle, every match
contains at least one piece unchanged. Only the text around these exact hits is verified, using the bit-parallel edit
distance of Myers (1999). There are no false negatives within the budget, and the search never shuffles documents.

A document may contain only a passage of an item, so each sliding window of a longer item is also a pattern, with its
own budget. Windows share pieces, which are short enough that every window covers ``k + 1`` complete ones.

Items often share boilerplate, so a single hit can produce thousands of candidates. Each item word missing from the
document costs one edit, and this lower bound prunes most candidates in bulk before any distance is computed.
The remaining windows are verified in vectorized batches.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.llm.texts import Words, apply_text_udf, split_words
from playa.operators.columns import union_by_name
from playa.operators.sizing import broadcast_if_small
from playa.scratch import materialize

_MATCH_FIELDS = ("item_id", "item_words", "distance", "start_word", "end_word")
# Longer pieces are looked up by a prefix of this many words; verification covers the rest.
_ANCHOR_WORDS = 8
_FILTER_BITS = 22
_WINDOW_BATCH_SIZE = 1 << 14
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Fuzzy matching thresholds and broadcast block size.

    A match allows up to ``error_rate`` edits per item word, as long as ``intact_words`` words remain unchanged.
    Shorter items must match exactly. Windows allow the same error rate and are sized so that ``passage_words`` words
    remain unchanged: by default 13 of 17, not necessarily consecutive.
    The benchmark is broadcast in blocks of about ``block_bytes``, and the documents are scanned once per block.
    """

    error_rate: float = 0.25
    intact_words: int = 8
    block_bytes: int = 16 << 20
    passage_words: int = 13

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")

    @property
    def window_words(self) -> int:
        return int(max(self.passage_words, self.intact_words) / (1 - self.error_rate))

    def budget(self, item_words: int) -> int:
        return max(
            0, min(int(self.error_rate * item_words), item_words - self.intact_words)
        )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains in full or in part.

    Each row has ``doc_id``, ``item_id``, ``item_words``, the minimum edit ``distance`` and the first word span at that
    distance, from ``start_word`` to ``end_word`` (exclusive). Case, punctuation, spacing and Unicode form are ignored.
    The distance and span refer to the full item if it is within its edit budget, and otherwise to its closest window.
    Texts and items that are null or have no words never match, and empty input produces no rows. Null ids stay null.
    Duplicate documents are each reported, while duplicate items are reported once. Other columns are ignored.
    """
    return union_by_name(
        [
            docs_df.select("doc_id", F.inline(matches))
            for matches in _matches_by_block(benchmark_df, config)
        ]
    )


def drop_contaminated_docs(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that have no match in :func:`find_benchmark_items`, keeping all columns.

    The first benchmark block is applied as a filter. Additional blocks record only the digests of matching texts,
    which are then removed with an anti join.
    """
    first_matches, *remaining_matches = _matches_by_block(benchmark_df, config)
    clean_df = docs_df.filter(F.size(first_matches) == 0)
    if not remaining_matches:
        return clean_df
    digest = F.unhex(F.sha2("text", 256))
    digest_dfs = [
        docs_df.filter(F.size(matches) > 0).select(digest.alias("digest"))
        for matches in remaining_matches
    ]
    contaminated_df = broadcast_if_small(
        materialize(union_by_name(digest_dfs).distinct())
    )
    return clean_df.join(
        contaminated_df, digest == contaminated_df["digest"], "left_anti"
    )


def best_occurrence(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span."""
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    distances = [
        len(pattern),
        *_iter_edit_distances(
            len(pattern), (match_masks.get(symbol, 0) for symbol in text)
        ),
    ]
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)


def _iter_edit_distances(size: int, match_masks: Iterable) -> Iterator:
    """For each text symbol, yield the minimum edit distance from a pattern of length ``size`` to a span ending there.

    Each symbol is given as a bitmask of its positions in the pattern: an integer, or an array for a batch of patterns
    and texts. ``vert_pos`` and ``vert_neg`` mark the +1 and -1 vertical deltas in one column of the distance matrix.
    """
    row_mask, last_row = (1 << size) - 1, size - 1
    vert_pos, vert_neg, distance = row_mask, 0, size
    for match_mask in match_masks:
        match_or_neg = match_mask | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & row_mask
        vert_neg = horiz_pos << 1 & diag_zero & row_mask
        yield distance


def _best_occurrences(
    patterns: np.ndarray, text: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Compute :func:`best_occurrence` for each ``patterns[i]`` in ``width`` words of ``text`` from ``starts[i]``."""
    size = patterns.shape[1]
    bits = np.array(
        [1 << position for position in range(size)], np.int64 if size < 63 else object
    )
    positions = starts + np.arange(width)[:, None]
    symbols = np.where(
        (positions >= 0) & (positions < len(text)),
        text.take(positions, mode="clip"),
        -1,
    )
    distances = np.array(
        list(
            _iter_edit_distances(
                size, ((patterns == step[:, None]) @ bits for step in symbols)
            )
        ),
        np.int64,
    )
    return distances.min(axis=0), starts + distances.argmin(axis=0) + 1


def _find_match_start(
    pattern: list[int], text: np.ndarray, distance: int, end: int
) -> int:
    """Return the start of the shortest span that ends at ``end`` and is ``distance`` edits from ``pattern``."""
    return (
        end
        - best_occurrence(
            pattern[::-1],
            text[max(0, end - len(pattern) - distance) : end][::-1].tolist(),
        )[1]
    )


def _matches_by_block(
    benchmark_df: DataFrame, config: FuzzyMatchConfig
) -> Iterator[Column]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter(F.isnotnull("text")).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for block in range(num_blocks):
        table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        yield _build_matches_column(
            benchmark_df.sparkSession.sparkContext.broadcast(
                _PickleByValue(_PieceIndex(table, config))
            )
        )


class _PickleByValue:
    """A wrapper that unpickles as ``value``. Broadcasts pickle classes by reference, and executors may lack them."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _build_matches_column(index: Broadcast) -> Column:
    fields = ", ".join(f"{name}: long" for name in _MATCH_FIELDS)
    return apply_text_udf(
        lambda texts: index.value.matches(texts), f"array<struct<{fields}>>"
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
    texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    texts = pc.replace_substring_regex(texts, r"[^\pL\pN\pM \n]+", " ")
    return split_words(
        pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )


def _window_hashes(
    codes: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length in ``lengths`` with the hash of the n-gram starting at every position."""
    hashes = np.zeros(len(codes), np.uint64)
    symbols = (codes + 2).astype(np.uint64)
    for length in range(1, min(max(lengths, default=0), len(codes)) + 1):
        hashes = (
            hashes[: len(codes) - length + 1] + symbols[length - 1 :]
        ) * _ODD_MULTIPLIER
        if length in lengths:
            yield length, hashes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _iter_range_batches(
    starts: np.ndarray, ends: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges ``[start, end)``, yielding (range indices, values) in batches of at most ``batch_size``."""
    bounds = np.append(0, np.cumsum(ends - starts))
    for batch_start in range(0, bounds[-1], batch_size):
        positions = np.arange(batch_start, min(batch_start + batch_size, bounds[-1]))
        range_idx = np.searchsorted(bounds, positions, "right") - 1
        yield range_idx, starts[range_idx] + positions - bounds[range_idx]


class _PieceIndex:
    """A sorted hash index of the pieces in one block of items, with a bitmap prefilter that rejects most positions."""

    def __init__(self, items: pa.Table, config: FuzzyMatchConfig):
        self._ids = items["item_id"].to_pylist()
        self._items = _tokenize_lowercase(items["text"].combine_chunks())
        self._sizes = np.diff(self._items.bounds)
        self._budgets = np.array(
            [config.budget(size) for size in self._sizes.tolist()], np.int64
        )
        self._window = config.window_words
        self._window_budget = config.budget(config.window_words)
        self._window_piece = (self._window + 1) // (self._window_budget + 2)
        item_idx, offsets, lengths, is_window_piece = np.fromiter(
            self._pieces(), (np.int64, 4)
        ).T
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(lengths), np.uint64)
        for length, ngram_hashes in _window_hashes(self._items.codes, self._lengths):
            hashes[lengths == length] = ngram_hashes[
                (self._items.bounds[item_idx] + offsets)[lengths == length]
            ]
        order = np.argsort(hashes)
        self._keys = hashes[order]
        self._origins = np.column_stack([item_idx, offsets])[order]
        self._of_window = is_window_piece.astype(bool)[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._slots(hashes)] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_lowercase(texts)
        codes = (
            pc.index_in(words.vocabulary, self._items.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions, pieces = self._hits(codes)
        hit_bounds = np.searchsorted(positions, words.bounds)
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(np.diff(hit_bounds)).tolist():
            start, end = words.bounds[text_idx : text_idx + 2]
            text = codes[start:end]
            hit_slice = slice(*hit_bounds[text_idx : text_idx + 2])
            matches_by_text[text_idx] = self._matches_in(
                text, positions[hit_slice] - start, pieces[hit_slice]
            )
        return pa.array(
            matches_by_text,
            pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])),
        )

    def _pieces(self) -> Iterator[tuple[int, int, int, bool]]:
        for item_idx, (size, budget) in enumerate(
            zip(self._sizes.tolist(), self._budgets.tolist(), strict=True)
        ):
            num_pieces = min(size, budget + 1)
            for piece in range(num_pieces):
                start = size * piece // num_pieces
                end = size * (piece + 1) // num_pieces
                yield item_idx, start, min(end - start, _ANCHOR_WORDS), False
            if size > self._window:
                for start in range(
                    0, size - self._window_piece + 1, self._window_piece
                ):
                    yield item_idx, start, min(self._window_piece, _ANCHOR_WORDS), True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _hits(self, codes: np.ndarray) -> np.ndarray:
        """Return two rows: the sorted hit positions, and the index of the first piece with each hit's hash."""
        hit_arrays = [np.zeros((2, 0), np.int64)]
        for _, hashes in _window_hashes(codes, self._lengths):
            positions = np.flatnonzero(self._filter[self._slots(hashes)])
            pieces = np.searchsorted(self._keys, hashes[positions]).clip(
                max=len(self._keys) - 1
            )
            hit_arrays.append(
                np.stack([positions, pieces])[
                    :, self._keys[pieces] == hashes[positions]
                ]
            )
        hits = np.hstack(hit_arrays)
        return hits[:, np.argsort(hits[0])]

    def _matches_in(
        self, text: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> list[tuple]:
        """Return the match for each candidate item in one text: the full item, or else its closest window.

        A candidate consists of an item, a piece's offset in it, and the range of ``positions`` where the piece occurs.
        Ranges are expanded in batches, so memory is O(hits + pieces) rather than O(hits * pieces).
        """
        order = np.argsort(pieces, kind="stable")
        positions = positions[order]
        first_pieces, starts, counts = np.unique(
            pieces[order], return_index=True, return_counts=True
        )
        pieces_per_hash = (
            np.searchsorted(self._keys, self._keys[first_pieces], "right")
            - first_pieces
        )
        piece_idx = _concat_ranges(first_pieces, pieces_per_hash)
        candidates = np.column_stack(
            [
                self._origins[piece_idx],
                *np.repeat([starts, starts + counts], pieces_per_hash, axis=1),
            ]
        )
        is_window_piece = self._of_window[piece_idx]
        matches = dict(self._whole_items(text, positions, candidates[~is_window_piece]))
        matches.update(
            self._passages(
                text,
                positions,
                candidates[is_window_piece & ~np.isin(candidates[:, 0], list(matches))],
            )
        )
        return [
            (
                self._ids[item_idx],
                int(self._sizes[item_idx]),
                distance,
                _find_match_start(pattern, text, distance, end),
                end,
            )
            for item_idx, (distance, end, pattern) in sorted(matches.items())
        ]

    def _whole_items(
        self, text: np.ndarray, positions: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each candidate item within its edit budget, with the (distance, end, pattern) of its best match."""
        items, item_inverse = np.unique(candidates[:, 0], return_inverse=True)
        cum_missing, bounds = self._words_lacking(items, text)
        is_feasible = np.diff(cum_missing[bounds]) <= self._budgets[items]
        for item_idx, group in groupby(
            sorted(candidates[is_feasible[item_inverse]].tolist()), itemgetter(0)
        ):
            starts = {
                start
                for _, offset, begin, end in group
                for start in (positions[begin:end] - offset).tolist()
            }
            if occurrence := self._verify(item_idx, text, sorted(starts)):
                yield item_idx, occurrence

    def _passages(
        self, text: np.ndarray, positions: np.ndarray, candidates: np.ndarray
    ) -> dict[int, tuple]:
        """Map each candidate item to the (distance, end, pattern) of its closest window, if within the edit budget."""
        best_by_item: dict[int, tuple] = {}
        size, budget = self._window, self._window_budget
        windows, offsets, hit_starts, hit_ends = self._possible_windows(
            text, candidates
        )
        for rows, hits in _iter_range_batches(hit_starts, hit_ends, _WINDOW_BATCH_SIZE):
            # Deduplicate alignments, since pieces of the same window usually imply the same start position.
            alignments = np.unique(
                windows[rows] * (len(text) + size)
                + positions[hits]
                - offsets[rows]
                + size
            )
            window_starts, match_ends = np.divmod(alignments, len(text) + size)
            patterns = self._items.codes[window_starts[:, None] + np.arange(size)]
            search_starts = match_ends - size - budget
            distances, match_ends = _best_occurrences(
                patterns, text, search_starts, size + 2 * budget
            )
            items = np.searchsorted(self._items.bounds, window_starts, "right") - 1
            for row in np.flatnonzero(distances <= budget):
                item_idx = int(items[row])
                occurrence = (
                    int(distances[row]),
                    int(match_ends[row]),
                    patterns[row].tolist(),
                )
                best_by_item[item_idx] = min(
                    occurrence, best_by_item.get(item_idx, occurrence)
                )
        return best_by_item

    def _possible_windows(
        self, text: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate pieces of the windows that could still match within the edit budget.

        Each has its window's start in the flattened item words, its offset in the window and its range of positions.
        """
        candidates = candidates[np.lexsort((candidates[:, 1], candidates[:, 0]))]
        items, item_inverse = np.unique(candidates[:, 0], return_inverse=True)
        cum_missing, bounds = self._words_lacking(items, text)
        starts = np.flatnonzero(
            cum_missing[self._window :] - cum_missing[: -self._window]
            <= self._window_budget
        )
        starts = starts[
            starts + self._window <= bounds[np.searchsorted(bounds, starts, "right")]
        ]
        piece_positions = bounds[item_inverse] + candidates[:, 1]
        lo, hi = np.searchsorted(
            piece_positions, [starts, starts + self._window - self._window_piece + 1]
        )
        covered_pieces = _concat_ranges(lo, hi - lo)
        offset_in_window = piece_positions[covered_pieces] - np.repeat(starts, hi - lo)
        item_idx, offset_in_item, hit_starts, hit_ends = candidates[covered_pieces].T
        return (
            self._items.bounds[item_idx] + offset_in_item - offset_in_window,
            offset_in_window,
            hit_starts,
            hit_ends,
        )

    def _words_lacking(
        self, items: np.ndarray, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative count of words missing from ``text`` over the flattened ``items``, and their bounds."""
        # The extra last slot handles code -1, which marks out-of-vocabulary words.
        is_missing = np.ones(len(self._items.vocabulary) + 1, bool)
        is_missing[text] = False
        sizes = self._sizes[items]
        words = self._items.codes[_concat_ranges(self._items.bounds[items], sizes)]
        return np.append(0, np.cumsum(is_missing[words])), np.append(
            0, np.cumsum(sizes)
        )

    def _verify(
        self, item_idx: int, text: np.ndarray, starts: list[int]
    ) -> tuple | None:
        """Return the item's best match near any of the sorted ``starts``, or None if it exceeds the edit budget."""
        item = self._items.codes[
            self._items.bounds[item_idx] : self._items.bounds[item_idx + 1]
        ].tolist()
        budget = int(self._budgets[item_idx])
        spans: list[list[int]] = []
        for start in starts:
            if not spans or start - budget > spans[-1][1]:
                spans.append([max(0, start - budget), 0])
            spans[-1][1] = start + len(item) + budget
        occurrences = [
            (best_occurrence(item, text[lo:hi].tolist()), lo) for lo, hi in spans
        ]
        distance, end = min((distance, lo + end) for (distance, end), lo in occurrences)
        return (distance, end, item) if distance <= budget else None
