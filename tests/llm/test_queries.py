"""Tests for the corpus queries on the sample tables."""

import duckdb
import pytest

from playa.llm import definitions, queries
from playa.sources.raw import read_raw
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture(scope="module")
def connection(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, definitions.DEDUPLICATED_LINES_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
    ],
    ids=["lines", "near duplicates"],
)
def test_query_matches_sql_definition(spark, sample_dir, connection, query, statement):
    actual_df = query(spark, sample_dir)
    assert_matches_sql(actual_df.dtypes, actual_df.toArrow(), connection, statement)


def test_finds_all_exact_benchmark_matches(spark, sample_dir, connection):
    exact_match_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    matches_df = (
        queries.benchmark_matches(spark, sample_dir)
        .filter("distance = 0")
        .select("doc_id", "item_id")
    )
    assert (
        set(collect_rows(matches_df))
        >= set(connection.sql(exact_match_sql).fetchall())
        != set()
    )


def test_language_prediction_accuracy_on_holdout_set(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).join(
        read_raw(spark, sample_dir, "documents"), "doc_id"
    )
    metric_exprs = (
        "avg(int(held_out))",
        "avg(int(lang_pred = lang)) FILTER (WHERE held_out)",
    )
    holdout_fraction, accuracy = predictions_df.selectExpr(*metric_exprs).first()
    assert 0.2 < holdout_fraction < 0.3 and accuracy > 0.98


def test_outlier_detection_matches_quality_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        read_raw(spark, sample_dir, "labels"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    retention_by_label = dict(collect_rows(labelled_df.groupBy("quality").avg("kept")))
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_training_mix_matches_domain_weights(spark, sample_dir):
    tokens_by_domain = dict(
        collect_rows(
            queries.training_mix(spark, sample_dir)
            .groupBy("domain")
            .sum("tokens_taken")
        )
    )
    percentages = {
        domain: 100 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(
        queries.TRAINING_MIXTURE.weights["domain"], abs=0.001
    )
