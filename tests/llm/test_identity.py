"""Tests for deduplication by ID with arbitrary column names."""

from playa.llm.identity import deduplicate_by_id
from tests.llm.prose import TEXT_SCHEMA
from tests.support import assert_same_rows


def test_deduplication_preserves_arbitrarily_named_columns(frame):
    docs_df = frame(
        [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c"), (None, "c")], TEXT_SCHEMA
    )
    wide_df = docs_df.selectExpr(
        "7 AS _position", "*", "8 AS row", "9 AS id", "10 AS `a``b.c`"
    )
    deduplicated_df = deduplicate_by_id(wide_df)
    assert deduplicated_df.columns == wide_df.columns
    assert_same_rows(
        deduplicated_df,
        [
            (7, *row, 8, 9, 10)
            for row in [(1, "a"), (2, None), (None, "c"), (None, "c")]
        ],
    )
