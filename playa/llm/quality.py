"""Document quality filtering: two fixed-threshold checks, then outlier detection within peer groups."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.llm.mcd import BLOCK_ROWS, chi_square_quantile, fit_groups, mahalanobis
from playa.llm.text_statistics import STATISTICS, with_text_statistics
from playa.operators.ranking import first_per_key
from playa.scratch import leaves_only_result, materialize

# Document features, transformed to be approximately normal, mapped to their minimum scale. The floor keeps a small
# difference, such as one repeated line, from being flagged as an outlier even in a peer group with zero variance.
_FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.04,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.02,
    "asin(sqrt(n_short_words / n_words))": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_upper_words / n_words))": 0.08,
    "asin(sqrt(n_letterless_words / n_words))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``outlier_chance`` is the fraction of normally distributed peers rejected as outliers."""

    min_words: int = 20
    max_repeat_percent: int = 30
    outlier_chance: float = 1e-4
    min_peers: int = 50
    block_rows: int = BLOCK_ROWS

    @property
    def max_distance(self) -> float:
        return math.sqrt(
            chi_square_quantile(1 - self.outlier_chance, len(_FEATURE_SCALE_FLOORS))
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`with_text_statistics` counts, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base checks if it is null, has too few words or has too many repeated words. Other documents are
    kept unless their Mahalanobis distance from their peer group's robust fit exceeds ``rules.max_distance``.
    Peers are the passing documents with the same ``lang`` and ``source``, using null-safe equality. Groups smaller
    than ``rules.min_peers`` fall back to the language, then to the whole corpus. If that is also too small, the
    distance is null and the document is kept. Duplicate rows count once in a fit but are all returned, as are rows
    with a null id. Other columns are ignored, and empty input returns no rows.
    """
    peer_key = F.array(
        F.col("lang").cast("string"), F.col("source").cast("string")
    ).alias("peers")
    stats = materialize(
        with_text_statistics(docs.select("doc_id", peer_key, "text")).drop("text")
    )
    is_too_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features = stats.withColumn("base_failed", is_too_short | is_repetitive).withColumn(
        "vector",
        F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURE_SCALE_FLOORS))),
    )
    distance = mahalanobis(F.col("vector"), F.col("centre"), F.col("whitening"))
    is_inlier = F.coalesce(F.col("distance") <= rules.max_distance, F.lit(True))
    return (
        features.join(
            _fit_peer_groups(features.filter("NOT base_failed"), rules), "peers", "left"
        )
        .withColumn("distance", F.round(distance, 6))
        .select(
            "doc_id",
            *STATISTICS,
            "base_failed",
            (~F.col("base_failed") & is_inlier).alias("kept"),
            "distance"
        )
    )


@leaves_only_result
def _fit_peer_groups(passing: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language and source, return the fit of the most specific peer group that is large enough."""
    groups = F.explode(
        F.array(*(F.slice("peers", 1, depth) for depth in range(3)))
    ).alias("group")
    fits = fit_groups(
        passing.select(groups, "vector"),
        list(_FEATURE_SCALE_FLOORS.values()),
        rules.min_peers,
        rules.block_rows,
    )
    candidate_fits = (
        passing.select("peers")
        .distinct()
        .select("peers", groups)
        .join(materialize(fits), "group")
    )
    return first_per_key(candidate_fits, ["peers"], [F.size("group").desc()]).drop(
        "group"
    )
