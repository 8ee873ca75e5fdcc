"""Tests for data mixing against hand-computed token budgets and a sequential per-leaf reference sampler."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from playa.llm.mixing import Mixture, allocate_leaf_budgets, mix
from tests.support import assert_same_rows, get_query_plan, collect_rows

SOURCED_TEXT_SCHEMA = "doc_id long, text string, source string"
LEAF_SIZES = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/a": 1000,
    "books/en/c": 100,
    "books/de/c": 20,
    "spam/en/d": 70,
}
MIXTURE = Mixture({"domain": {"spam": 0}, "lang": {"en": 3, "books/en": 1}})


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (80, [15, 15, 10, 20, 20]),
        # Source b and German books are exhausted; their unused budget goes only to their siblings.
        (400, [130, 20, 50, 160, 40]),
        # All books are exhausted, so the remaining budget is split by weight across the web languages.
        (None, [1450, 20, 490, 200, 40]),
        (10**6, [2000, 20, 2000, 200, 40]),
        (7, [1, 1, 1, 2, 2]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(frame, total, budgets):
    leaves_df = frame(
        [(path.split("/"), tokens) for path, tokens in LEAF_SIZES.items()],
        "path array<string>, tokens long",
    )
    budgets_df = allocate_leaf_budgets(leaves_df, replace(MIXTURE, total_tokens=total))
    assert_same_rows(
        budgets_df.select(F.array_join("path", "/"), "budget"),
        zip(LEAF_SIZES, budgets, strict=False),
    )


def test_fills_each_leaf_budget_exactly_in_seeded_epoch_order(frame):
    rng = random.Random(6)
    rows = [
        (n, "word " * rng.randint(1, 30), "hot" if n < 900 else "rare")
        for n in range(1000)
    ]
    docs_df = frame(rows, SOURCED_TEXT_SCHEMA)
    mixture = Mixture(levels=["source"], total_tokens=8000, max_epochs=4, seed=11)
    doc_epochs_df = docs_df.withColumn("epoch", F.expr("explode(sequence(0, 3))"))
    remaining_tokens = {"hot": 4000, "rare": 4000}
    expected = []
    for doc_id, text, source, epoch in collect_rows(
        doc_epochs_df.orderBy("epoch", F.xxhash64(F.lit(11), "epoch", "doc_id"))
    ):
        if tokens_taken := min(remaining_tokens[source], len(text.split())):
            expected.append((doc_id, epoch, tokens_taken))
            remaining_tokens[source] -= tokens_taken
    mixed_df = mix(docs_df.repartition(5), mixture)
    assert_same_rows(mixed_df.select("doc_id", "epoch", "tokens_taken"), expected)
    assert max(epoch for _, epoch, _ in expected) == 2 and not any(
        remaining_tokens.values()
    )
    assert "Python" not in get_query_plan(mixed_df)


def test_handles_edge_case_documents(frame):
    long_text = "word " * 500_000
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (None, "no id", "a"),
        *[(3, "two words", None)] * 2,
        (4, long_text, "a"),
    ]
    docs_df = frame(rows, SOURCED_TEXT_SCHEMA).selectExpr(
        "*", "'old' AS epoch", "1 AS path"
    )
    mixed_df = mix(docs_df, Mixture(levels=["source"])).select(
        "doc_id", "text", "path", "epoch", "tokens_taken"
    )
    assert_same_rows(
        mixed_df,
        [
            (3, "two words", 1, 0, 2),
            (3, "two words", 1, 1, 2),
            (4, long_text, 1, 0, 499_998),
        ],
    )


def test_handles_empty_input(frame):
    assert mix(frame([], SOURCED_TEXT_SCHEMA), Mixture(levels=["source"])).isEmpty()


@pytest.mark.parametrize(
    "weights",
    [{"colour": {}}, {"lang": {"en": -1}}, {"lang": {"en": float("nan")}}],
    ids=str,
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)
