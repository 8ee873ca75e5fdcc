"""Vectorized text processing, chunked to limit memory use per task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 512

ChunkFunction = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order, each with its text index and ``vocabulary`` index."""

    text_no: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace. The words of text ``i`` are in the slice ``bounds[i]:bounds[i + 1]``."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return Words(text_idx, encoded.indices.to_numpy(), encoded.dictionary, bounds)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings.

    A chunk can exceed the byte limit only if it holds a single text.
    """
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())]
    start = 0
    while start < len(texts):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right") - 1 - start
        )
        n_rows = int(np.clip(n_within_limit, 1, _CHUNK_ROWS))
        yield texts.slice(start, n_rows).fill_null("")
        start += n_rows


def apply_text_udf(chunk_fn: ChunkFunction, return_type: str | StructType) -> Column:
    """Apply ``chunk_fn`` to chunks of the ``text`` column as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8("text"))


def with_text_fields(
    docs: DataFrame, chunk_fn: ChunkFunction, schema_ddl: str
) -> DataFrame:
    """Add the struct fields returned by ``chunk_fn`` as columns, replacing any with the same names."""
    schema = StructType.fromDDL(schema_ddl)
    # The generator blocks predicate pushdown, which could otherwise make Spark evaluate the UDF twice.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(apply_text_udf(chunk_fn, schema)))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly and without collisions using the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
