"""Tests for benchmark decontamination against a dynamic-programming edit distance reference."""

import pickle
import random
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playa.llm import decontamination
from playa.llm.decontamination import (
    FuzzyMatchConfig,
    best_occurrence,
    find_benchmark_items,
    drop_contaminated_docs,
)
from tests.llm.prose import TEXT_SCHEMA, generate_text, replace_random_words
from tests.support import assert_same_rows, get_query_plan

ITEM_SCHEMA = "item_id long, text string"
SYMBOL_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=90)


def compute_expected_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None)
@given(SYMBOL_LIST_STRATEGY.filter(len), SYMBOL_LIST_STRATEGY)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert best_occurrence(pattern, text) == compute_expected_best_match(pattern, text)


@pytest.mark.parametrize(
    "search",
    [
        FuzzyMatchConfig(),
        FuzzyMatchConfig(0.4, 2, block_bytes=150),
        FuzzyMatchConfig(0.0),
    ],
    ids=str,
)
def test_finds_all_matches_within_edit_budget(frame, search):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=size) for size in (1, 3, 8, 9, 12, 20, 33, 70)]

    def mutate_and_pad(words):
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randint(0, len(words))
            inserted = rng.choices("abz", k=rng.randint(0, 1))
            words = words[:position] + inserted + words[position + rng.randint(0, 1) :]
        return (
            rng.choices("abcz", k=rng.randint(0, 9))
            + words
            + rng.choices("cdez", k=rng.randint(0, 9))
        )

    docs = [mutate_and_pad(item) for item in items * 15]
    distances = [
        (d, i, compute_expected_best_match(item, doc)[0])
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    matches_df = find_benchmark_items(
        frame(list(enumerate(map(" ".join, docs))), TEXT_SCHEMA),
        frame(list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
        search,
    )
    expected = [row for row in distances if row[2] <= search.budget(len(items[row[1]]))]
    window_size = search.window_words
    for d, i, _ in set(distances) - set(expected):
        window_distances = [
            compute_expected_best_match(items[i][start : start + window_size], docs[d])[
                0
            ]
            for start in range(len(items[i]) - window_size + 1)
        ]
        if window_distances and min(window_distances) <= search.budget(window_size):
            expected.append((d, i, min(window_distances)))
    assert_same_rows(matches_df.select("doc_id", "item_id", "distance"), expected)


def test_finds_passage_at_any_offset_in_item(frame):
    words = [f"w{i}" for i in range(100)]
    passages = [words[start : start + 13] for start in range(88)]
    edited = ["other" if i % 5 == 4 else word for i, word in enumerate(words[40:70])]
    too_short = [words[start : start + 12] for start in range(89)]
    texts = [
        f"{generate_text(1, 9)} {' '.join(passage)} {generate_text(2, 9)}"
        for passage in (*passages, edited, *too_short)
    ]
    matches_df = find_benchmark_items(
        frame(list(enumerate(texts)), TEXT_SCHEMA),
        frame([(7, " ".join(words))], ITEM_SCHEMA),
    )
    assert_same_rows(
        matches_df,
        [*((doc_id, 7, 100, 4, 9, 22) for doc_id in range(88)), (88, 7, 100, 3, 9, 26)],
    )


def test_handles_edge_case_documents_and_items(frame):
    item = generate_text("item", 20, "south")
    rows = [
        (1, f"{generate_text(1, 400_000)} {item}"),
        (2, "Two words: " + item.upper().replace(" ", "!! |\n")),
        *[(3, replace_random_words(f"{item}", 3, 5))] * 2,
        (None, item),
        (4, replace_random_words(item, 4, 6)),
        (5, "他问：北京是哪个国家的首都？请回答"),
        *[(6, None), (7, ""), (8, "?!")],
    ]
    docs_df = frame(rows, TEXT_SCHEMA).selectExpr(
        "*", "'mine' AS item_id", "7 AS `odd.name`"
    )
    benchmark_df = frame(
        [
            (0, item),
            (0, item),
            (None, "北京是哪个国家的首都"),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
        ITEM_SCHEMA,
    )
    matches_df = find_benchmark_items(docs_df, benchmark_df)
    expected_spans = [
        (1, 0, 20, 0, 400_000, 400_020),
        (2, 0, 20, 0, 2, 22),
        (None, 0, 20, 0, 0, 20),
        (5, None, 10, 0, 2, 12),
    ]
    assert_same_rows(matches_df.filter("distance = 0"), expected_spans)
    assert_same_rows(
        matches_df.filter("distance > 0").select("doc_id", "distance"), [(3, 5), (3, 5)]
    )

    clean_df = drop_contaminated_docs(docs_df, benchmark_df)
    assert_same_rows(
        clean_df, [(*row, "mine", 7) for row in rows if row[0] in (4, 6, 7, 8)]
    )
    assert "Exchange" not in get_query_plan(clean_df)
    assert (
        drop_contaminated_docs(
            docs_df, benchmark_df, FuzzyMatchConfig(block_bytes=150)
        ).count()
        == 4
    )


def test_handles_empty_inputs(frame):
    docs_df = frame([(1, "some text")], TEXT_SCHEMA)
    assert find_benchmark_items(docs_df, frame([], ITEM_SCHEMA)).isEmpty()
    assert find_benchmark_items(
        docs_df.limit(0), frame([(1, "some text")], ITEM_SCHEMA)
    ).isEmpty()


def test_broadcast_index_works_without_package_on_executors(spark, frame, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    find_benchmark_items(frame([], TEXT_SCHEMA), frame([(1, "some text")], ITEM_SCHEMA))
    script = """import pickle, sys, pyarrow
sys.modules["playa"] = None
assert pickle.load(sys.stdin.buffer).matches(pyarrow.array(["Some text."])).to_pylist()[0]"""
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(broadcast_values[0]),
        check=True,
    )


def test_multi_block_benchmark_filters_documents_from_source_files(
    spark, frame, tmp_path
):
    items = [(item_id, generate_text(f"item {item_id}", 30)) for item_id in range(9)]
    clean_rows = [
        (0, generate_text("clean", 50)),
        (20, None),
        (21, ""),
        *[(None, generate_text("twice", 50))] * 2,
    ]
    contaminated_rows = [
        (item_id, f"{generate_text(item_id, 20)} {replace_random_words(text, 1, 2)}")
        for item_id, text in items
    ]
    frame(
        [*clean_rows, *contaminated_rows, (None, items[0][1])], TEXT_SCHEMA
    ).selectExpr("*", "1 AS digest").write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    clean_df = drop_contaminated_docs(
        docs_df,
        frame(items, "item_id long, text string"),
        FuzzyMatchConfig(block_bytes=600),
    )
    assert_same_rows(clean_df, [(*row, 1) for row in clean_rows])
    assert set(docs_df.inputFiles()) < set(clean_df.inputFiles())


def test_shared_phrase_does_not_trigger_verification_of_all_items(monkeypatch):
    preamble = generate_text("preamble", 12)
    verified_patterns = []
    items = [f"{preamble} {generate_text(item_id, 48)}" for item_id in range(500)]
    at_budget_text = f"{preamble} {replace_random_words(generate_text(7, 48), 1, 15)}"
    over_budget_text = f"{preamble} {replace_random_words(generate_text(7, 48), 1, 16)}"
    texts = [
        at_budget_text,
        over_budget_text,
        *(f"{generate_text(f'doc {i}', 200)} {preamble}" for i in range(20)),
    ]

    def spy_best_occurrence(pattern, text):
        verified_patterns.append(pattern)
        return best_occurrence(pattern, text)

    monkeypatch.setattr(decontamination, "best_occurrence", spy_best_occurrence)
    index = decontamination._PieceIndex(
        pa.table({"item_id": range(500), "text": items}), FuzzyMatchConfig()
    )
    at_budget_matches, over_budget_matches, *other_matches = index.matches(
        pa.array(texts)
    ).to_pylist()
    assert [(match["item_id"], match["distance"]) for match in at_budget_matches] == [
        (7, 15)
    ] and not any(other_matches)
    min_distance = min(
        compute_expected_best_match(
            items[7].split()[start : start + 17], over_budget_text.split()
        )[0]
        for start in range(44)
    )
    assert [(match["item_id"], match["distance"]) for match in over_budget_matches] == [
        (7, min_distance)
    ]
    assert len(verified_patterns) < len(texts)
