"""Tests for secret scanning. All credentials are synthetic, generated deterministically, and grant no access."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from playa.llm.forest import train_forest
from playa.llm.secret_scan import find_candidates, scan_secrets, train_filter
from tests.llm.prose import generate_text
from tests.support import assert_same_rows, get_query_plan, collect_rows

FILE_SCHEMA = "doc_id long, path string, text string"


def generate_synthetic_files(seed, count):
    """Yield files with one candidate each. Files with an even doc_id contain a secret."""
    rng = random.Random(seed)
    for doc_id in range(count):
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        random_token = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        identifier = generate_text(doc_id, 9).replace(" ", "_")
        positive_examples = [
            ("app/main.py", f'token = "{random_token}"'),
            (".env", f"API_KEY={random_token}"),
        ]
        negative_examples = [
            ("app/main.py", f'commit = "{random_token}"'),
            ("tests/login.py", f'token = "{random_token}"'),
            (".env", f"API_KEY={identifier}"),
            ("notes.txt", identifier),
        ]
        path, line = rng.choice(negative_examples if doc_id % 2 else positive_examples)
        yield doc_id, path, f"{generate_text(rng.random(), 12)} {line} {generate_text(rng.random(), 12)}"


@pytest.fixture(scope="module")
def model(frame):
    candidates_df = find_candidates(
        frame(list(generate_synthetic_files(1, 1200)), FILE_SCHEMA)
    )
    return train_filter(
        candidates_df.withColumn(
            "is_secret", F.expr("if(doc_id < 9, NULL, doc_id % 2 = 0)")
        ),
        1000,
    )


def test_forest_sql_expression_predicts_training_labels(spark):
    training_df = spark.range(900).selectExpr("id % 30 AS x", "(id DIV 30) / 1e6 AS y")
    training_df = training_df.withColumn("label", F.expr("x < 20 AND y > 9.5e-6"))
    forest = train_forest(training_df, ["x", "y"], "label", trees=9)
    assert len(forest.trees) == 9
    assert training_df.filter((forest.vote() > 0.5) != F.col("label")).isEmpty()


def test_filters_false_positives_on_holdout_set(frame, model):
    findings_df = scan_secrets(
        frame(list(generate_synthetic_files(2, 600)), FILE_SCHEMA), model
    )
    flagged_ids = {doc_id for (doc_id,) in collect_rows(findings_df.select("doc_id"))}
    assert len(flagged_ids ^ set(range(0, 600, 2))) <= 6
    assert not any(
        operator in get_query_plan(findings_df)
        for operator in ("Exchange", "Python", "UDF")
    )


def test_candidate_offsets_are_correct_in_long_text(frame):
    values = [f"{n:016d}" for n in range(20_000)]
    candidates_df = find_candidates(
        frame([(1, None, "".join(f"😀 {value} " for value in values))], FILE_SCHEMA)
    )
    assert_same_rows(
        candidates_df.select("start", "value"),
        [(2 + 19 * n, value) for n, value in enumerate(values)],
    )


def test_context_window_includes_adjacent_candidates(frame):
    rng = random.Random(4)
    parts = [
        rng.choice(
            [f",:{n:08d}", f" {n:016d}", f" é😀 {n:070d}", f" {generate_text(n, 12)}"]
        )
        for n in range(400)
    ]
    text = "".join([*parts, *(f",:{n:08d}" for n in range(150))])
    candidates = find_candidates(frame([(1, None, text)], FILE_SCHEMA)).collect()
    assert len(candidates) > 400
    for row in candidates:
        assert (row.before, row.after) == (
            text[: row.start][-48:],
            text[row.start + len(row.value) :][:48],
        )


def test_detects_secret_after_long_key_name(frame, model):
    # Synthetic test credential.
    secret = hashlib.sha1(b"made up").hexdigest()
    prefixes = [
        "AWS_SECRET_ACCESS_KEY=",
        "DATABASE_PASSWORD: ",
        'oauth_client_secret = "',
    ]
    findings_df = scan_secrets(
        frame(
            [(n, ".env", prefix + secret) for n, prefix in enumerate(prefixes)],
            FILE_SCHEMA,
        ),
        model,
    )
    assert_same_rows(
        findings_df.select("doc_id", "start", "length"),
        [(n, len(prefix), 40) for n, prefix in enumerate(prefixes)],
    )


def test_handles_edge_case_documents(frame, model):
    secret = hashlib.sha1(b"made up").hexdigest()
    text = f'é😀 token = "{secret}"'
    rows = [
        (1, "a", None),
        (2, None, ""),
        *[(3, None, text)] * 2,
        (None, "a", text),
        (4, "a", "ka" * 200_000),
    ]
    findings_df = scan_secrets(
        frame(rows, FILE_SCHEMA).selectExpr(
            "*", "1 AS score", "2 AS value", "3 AS gaps"
        ),
        model,
    )
    expected_finding = (12, 40, hashlib.sha256(secret.encode()).hexdigest())
    assert_same_rows(
        findings_df.drop("score"),
        [(doc_id, *expected_finding) for doc_id in (3, 3, None)],
    )


def test_handles_empty_tables(frame, model):
    assert scan_secrets(frame([], FILE_SCHEMA), model).isEmpty()
    untrained_model = train_filter(
        find_candidates(frame([], FILE_SCHEMA)).withColumn("is_secret", F.lit(True))
    )
    assert (
        scan_secrets(
            frame(list(generate_synthetic_files(3, 4)), FILE_SCHEMA), untrained_model
        ).count()
        == 4
    )
