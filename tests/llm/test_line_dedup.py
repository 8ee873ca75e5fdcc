"""Tests for line-level deduplication and its multi-level index."""

import random
import re
from collections import defaultdict

from playa.llm.line_dedup import LineIndex, LineRule, drop_repeated_lines
from playa.llm.texts import WHITE_SPACE
from tests.llm.prose import TEXT_SCHEMA, ascii_lower
from tests.support import assert_same_rows, get_query_plan

COMMON_LINE = "twenty code points é"


def compute_expected_line_dedup(rows, rule=LineRule()):
    def normalize_line(line):
        return ascii_lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
            ),
        )
        for doc_id, text in rows
    ]


def test_handles_edge_case_documents(frame):
    short_line = "nineteen characters"
    rare_line = "a line that only two documents have"
    cases = [
        (
            9,
            f"{COMMON_LINE}\n{COMMON_LINE}\n{short_line}",
            f"{COMMON_LINE}\n{COMMON_LINE}\n{short_line}",
            3,
            0,
        ),
        (-1, f"\t TWENTY code points é\r\n\n{short_line}\n", f"\n{short_line}\n", 4, 1),
        *[
            (
                2,
                f"{rare_line}\n{COMMON_LINE}\n{short_line}",
                f"{rare_line}\n{short_line}",
                3,
                1,
            )
        ]
        * 2,
        (2, f"{COMMON_LINE}\n{rare_line}", rare_line, 2, 1),
        (
            3,
            f"{rare_line}\ntwenty code points É",
            f"{rare_line}\ntwenty code points É",
            2,
            0,
        ),
        (4, f"{COMMON_LINE}\n" * 100_000 + "end", "end", 100_001, 100_000),
        (None, COMMON_LINE, COMMON_LINE, 1, 0),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
    ]
    docs_df = frame([case[:2] for case in cases], TEXT_SCHEMA).selectExpr(
        "*", "'old' AS n_lines", "1 AS row", "2 AS `a.b`"
    )
    deduplicated_df = drop_repeated_lines(docs_df, batches=2)
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert_same_rows(
        deduplicated_df,
        [
            (doc_id, expected_text, n_lines, 1, 2, n_dropped)
            for doc_id, _, expected_text, n_lines, n_dropped in cases
        ],
    )


def test_handles_empty_input(frame):
    assert drop_repeated_lines(frame([], TEXT_SCHEMA)).isEmpty()


def test_index_supports_out_of_order_batches_and_reopening(spark, frame, tmp_path):
    rng = random.Random(5)
    rule = LineRule(min_chars=2)
    index_dir = str(tmp_path / "it's an index")
    rows = [
        (doc_id, "\n".join(str(rng.randrange(80)) for _ in range(5)))
        for doc_id in range(40)
    ]
    batches = [frame(rows[start::3], TEXT_SCHEMA) for start in range(3)]
    index = LineIndex(spark, index_dir, rule, fan_in=2)
    for batch_df in batches[:2]:
        index.add(batch_df)
    assert len(list((tmp_path / "it's an index").iterdir())) == 1

    # Simulate an incomplete run left by an interrupted write.
    (tmp_path / "it's an index" / "run-2-0-3-8-stopped").mkdir()
    index = LineIndex(spark, index_dir, rule, fan_in=2)
    index.add(batches[0])
    assert [run.level for run in index.runs.live()] == [1, 0]
    assert index.runs.read(index.runs.live()[-1]).isEmpty()

    plan = get_query_plan(
        index.news(
            spark.range(9).selectExpr(
                "id AS hash_high", "id AS hash_low", "id AS doc_id"
            )
        )
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("SortMergeJoin"), operators.count("Exchange")) == (2, 1)

    index.add(batches[2])
    assert [run[1:4] for run in index.runs.live()] == [(2, 0, 3)]
    assert_same_rows(
        index.clean(frame(rows, TEXT_SCHEMA)).select("doc_id", "text"),
        compute_expected_line_dedup(rows, rule),
    )


def test_deduplicates_batch_without_shuffling_index(spark, frame, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(6)
    rule = LineRule(min_chars=2)
    rows = [
        (doc_id, "\n".join(str(rng.randrange(80)) for _ in range(5)))
        for doc_id in range(40)
    ]
    previous_batch_df = frame(rows[::2], TEXT_SCHEMA)
    batch_df = frame(rows[1::2], TEXT_SCHEMA)
    index = LineIndex(spark, str(tmp_path), rule)
    assert_same_rows(index.clean(batch_df).select("doc_id", "text"), rows[1::2])

    index.add(previous_batch_df)
    index.add(batch_df)
    assert_same_rows(
        index.clean(batch_df).select("doc_id", "text"),
        compute_expected_line_dedup(rows, rule)[1::2],
    )
    plan = get_query_plan(
        index.holders_of(
            spark.range(9).selectExpr("id % 5 AS hash_high", "id % 3 AS hash_low")
        )
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert shuffle_inputs and not any("doc_id" in columns for columns in shuffle_inputs)
