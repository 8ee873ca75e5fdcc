"""MinHash signatures of word shingles, split into LSH bands and compressed into odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two documents
cancel out in the XOR of their sketches, so every bit of the result measures their difference. At high similarities,
a 64-byte sketch is therefore nearly as precise as the full signature.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playa.llm.texts import splitmix64, split_words

SIGNATURE_FIELDS = (
    "n_shingles long, set_digest binary, buckets array<long>, sketch binary"
)
SKETCH_BITS = 512


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words.

    At 80 percent, the default bands miss about 3 in a million pairs exactly at the threshold and far fewer above it.
    Candidate pairs are verified exactly unless their sketch estimate is more than ``sketch_margin`` below the
    threshold (five standard errors with the defaults). Lower thresholds need fewer rows per band and a wider margin.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    sketch_margin: float = 0.16
    seed: int = 0

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._hashed_sets(texts)
        samples = self._samples(shingle_sets)
        buckets = samples.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "buckets": pa.FixedSizeListArray.from_arrays(buckets, self.bands).cast(
                pa.list_(pa.int64())
            ),
            "sketch": pa.array(map(bytes, _odd_sketches(samples)), pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between corresponding rows of two sketch matrices."""
        odd_fraction = np.bitwise_count(left ^ right).sum(axis=1) / SKETCH_BITS
        symmetric_diff_size = (
            -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd_fraction, 1e-9))
        )
        return np.maximum(
            1 - symmetric_diff_size / (2 * self.bands * self.band_rows), 0
        )

    def is_plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.estimate(left, right) >= self.percent / 100 - self.sketch_margin

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text, which must contain at least one word.

        A text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(self.shingle_words)), strict=False)
        ) or {tuple(words)}

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in self._hashed_sets(texts)],
            pa.list_(pa.int64()),
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the :meth:`shingles` of each text as sorted, distinct 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        hashes = word_hashes.copy()
        for offset in range(1, self.shingle_words):
            same_text = words.text_no[offset:] == words.text_no[:-offset]
            np.copyto(
                hashes[:-offset],
                splitmix64(hashes[:-offset]) + word_hashes[offset:],
                where=same_text,
            )
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            doc_hashes = np.sort(
                hashes[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            shingle_sets.append(
                np.concatenate(
                    [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
                )
            )
        return shingle_sets

    def _samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash sample per set and permutation: a hash of the permutation id and its minimum value."""
        perm_ids = np.arange(self.bands * self.band_rows, dtype=np.uint64)
        multipliers = splitmix64(perm_ids + np.uint64(self.seed << 32)).astype(
            np.uint32
        ) | np.uint32(1)
        sizes = np.array([len(elements) for elements in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        # Odd multipliers permute the odd integers; an even element would keep its trailing zeros in every permutation.
        elements = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        minima = np.zeros((len(shingle_sets), len(perm_ids)), np.uint64)
        minima[sizes > 0] = np.transpose(
            [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
        )
        return splitmix64(minima | (perm_ids << np.uint64(32)))


def sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(sketches), SKETCH_BITS // 64
    )


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    bit_indices = np.arange(len(samples))[:, None] * SKETCH_BITS + (
        samples % np.uint64(SKETCH_BITS)
    ).astype(np.int64)
    flip_counts = np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits(
        (flip_counts & 1).astype(bool).reshape(len(samples), SKETCH_BITS), axis=1
    )
