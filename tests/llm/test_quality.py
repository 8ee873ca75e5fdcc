"""Test text statistics against a Python reference, and the robust fit on outliers that a classical fit would miss."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from playa.llm.mcd import chi_square_quantile, fit_groups, mcd_subset
from playa.llm.quality import evaluate_quality
from playa.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm.prose import TEXT_SCHEMA, generate_text, tokenize_words
from tests.support import assert_same_rows

PEER_GROUP_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(frame):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é😀 ",
        "\n",
        " \r\n",
        "#|",
        "\u00a0",
        "\v",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 11)], k=rng.randint(0, 60)))
        for _ in range(700)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                None,
                "a " * 8,
                "a " * 9,
                generate_text(1, 300_000) + generate_text(1, 50),
            ]
        )
    )
    actual_df = with_text_statistics(frame(rows, TEXT_SCHEMA)).select(
        "doc_id", *STATISTICS[:5]
    )
    assert_same_rows(
        actual_df, [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows]
    )


def test_mcd_subset_minimizes_covariance_determinant():
    points = np.random.default_rng(1).normal(size=(12, 2)) + np.repeat(
        [[0, 0], [6, 6]], [10, 2], axis=0
    )
    expected_subset = min(
        itertools.combinations(points.tolist(), 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert mcd_subset(points, 1e-12 * np.eye(2)).tolist() == list(expected_subset)
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.535, rel=0.002)


@pytest.mark.parametrize("block_rows", [10_000, 500])
def test_fit_is_robust_to_20_percent_outliers_and_many_duplicates(frame, block_rows):
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    points = [
        rng.multivariate_normal([1, 2], covariance, 4000),
        rng.normal([-2, 6], 0.3, (1000, 2)),
    ]
    points.append([[0, 1]] * 9000)
    rows = [("large", point) for point in np.vstack(points).tolist()] + [
        ("small", [0.0, 0.0])
    ]
    (fit,) = fit_groups(
        frame(rows, "group string, vector array<double>"), [0.01] * 2, 10, block_rows
    ).collect()
    assert fit.centre == pytest.approx([1, 2], abs=0.1)
    assert np.linalg.inv(np.transpose(fit.whitening) @ fit.whitening) == pytest.approx(
        covariance, rel=0.15
    )


def test_rejects_outliers_relative_to_peer_group(frame):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    valid_rows = [
        (n, generate_text(n, 30 + 3 * n), "north", "books") for n in range(150)
    ]
    valid_rows += [(200 + n, generate_table_text(n), "south", None) for n in range(60)]
    valid_rows += [
        (None, generate_text("a", 90), "north", "rare"),
        *[(300, generate_text("b", 90), "north", None)] * 2,
    ]
    # Deliberately corrupted for the test.
    outlier_texts = [
        generate_table_text("c"),
        generate_text("d", 90).upper(),
        generate_text("e", 90).replace(" ", "$$$ "),
    ]
    invalid_texts = [
        None,
        "",
        generate_text("f", 19),
        generate_text("g", 20) + " " + generate_text("g", 20),
    ]
    rows = (
        valid_rows
        + [(-1, text, "north", "books") for text in outlier_texts]
        + [(-2, text, None, None) for text in invalid_texts]
    )
    quality_df = evaluate_quality(
        frame(rows, PEER_GROUP_DOCUMENT_SCHEMA).selectExpr(
            "*", "'mine' AS kept", "1 AS peers"
        )
    )
    expected = (
        [(row[0], False, True) for row in valid_rows]
        + [(-1, False, False)] * 3
        + [(-2, True, False)] * 4
    )
    assert_same_rows(quality_df.select("doc_id", "base_failed", "kept"), expected)


@pytest.mark.parametrize("count", [0, 3])
def test_applies_only_base_checks_with_too_few_peers(frame, count):
    quality_df = evaluate_quality(
        frame(
            [(n, generate_text(n, 20), None, None) for n in range(count)],
            PEER_GROUP_DOCUMENT_SCHEMA,
        )
    )
    assert_same_rows(quality_df.select("kept", "distance"), [(True, None)] * count)
