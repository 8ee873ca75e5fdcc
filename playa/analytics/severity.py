"""Drought severity analytics: extent, duration and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.operators.ranking import top_n_per_group
from playa.operators.series import run_id, value_at_offset
from playa.plans.drought import (
    BAND_WIDTH,
    MAX_DSCI,
    SEVERE_DSCI,
    dsci_band,
    dsci_in_range,
    filter_valid_weeks,
)
from playa.plans.gold import normalize_panel_fips


def state_index(drought: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute each state's weekly DSCI as both an unweighted and a land-area-weighted mean of its counties."""
    return (
        drought.filter(dsci_in_range())
        .join(_land_areas(counties), "fips", "left")
        .groupBy("state", "map_date")
        .agg(
            F.count("*").alias("county_count"),
            F.count("area").alias("weighted_count"),
            F.avg("dsci").alias("mean_dsci"),
            F.expr("sum(dsci * area) / sum(area) AS weighted_dsci"),
        )
    )


def area_by_band(drought: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the share of land in each DSCI band per state and week, excluding counties with unknown area."""
    bands = [f"share_band_{band}" for band in range(MAX_DSCI // BAND_WIDTH + 1)]
    areas = (
        filter_valid_weeks(drought)
        .join(_land_areas(counties), "fips")
        .withColumn("band", F.lit(bands)[dsci_band()])
        .groupBy("state", "map_date")
        .pivot("band", bands)
        .sum("area")
        .fillna(0.0, bands)
    )
    total_area = sum(map(F.col, bands))
    shares = [(F.col(band) / total_area).alias(band) for band in bands]
    return areas.select(
        "state", "map_date", (total_area / 1e6).alias("land_km2"), *shares
    )


def fastest_worsening(
    drought: DataFrame, lag_weeks: int = 4, top_n: int = 10
) -> DataFrame:
    """Return each week's ``top_n`` counties by DSCI increase from exactly ``lag_weeks`` weeks earlier."""
    lagged_dsci = value_at_offset(
        "dsci", "fips", "map_date", -DAYS_PER_WEEK * lag_weeks
    )
    worsening = (
        filter_valid_weeks(drought)
        .withColumn("dsci_rise", F.col("dsci") - lagged_dsci)
        .filter("dsci_rise > 0")
    )
    ranked = top_n_per_group(
        worsening, ["map_date"], [F.desc("dsci_rise"), "fips"], top_n, "rise_rank"
    )
    return ranked.select(
        "map_date", "rise_rank", "fips", "county", "state", "dsci", "dsci_rise"
    )


def severe_episodes(panel: DataFrame, threshold: int = SEVERE_DSCI) -> DataFrame:
    """Find runs of consecutive severe drought weeks in each county. A missing week ends an episode."""
    return (
        panel.withColumn(
            "last_week", F.max("map_date").over(Window.partitionBy("fips"))
        )
        .filter(F.col("dsci") >= threshold)
        .withColumn("episode", run_id("fips", "map_date", DAYS_PER_WEEK))
        .groupBy("fips", "episode")
        .agg(
            F.min("map_date").alias("start_date"),
            F.max("map_date").alias("end_date"),
            F.count("*").cast("int").alias("week_count"),
            F.max("dsci").alias("peak_dsci"),
            F.expr("min_by(map_date, struct(-dsci, map_date)) AS peak_date"),
            F.sum("precipitation").alias("precipitation"),
            F.expr("any(map_date = last_week) AS ongoing"),
        )
        .drop("episode")
    )


def episodes_with_observed_onset(
    panel: DataFrame, threshold: int = SEVERE_DSCI
) -> DataFrame:
    """Find severe episodes preceded by a week below ``threshold``. ``ended`` is true only if one also follows.

    Episodes that start at the beginning of the series or after a missing week are excluded, as they may have
    begun earlier.
    """
    before, after = (
        value_at_offset("dsci", "fips", "map_date", days)
        for days in (-DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    return (
        normalize_panel_fips(panel)
        .withColumns(
            {
                "begins": before < threshold,
                "ends": F.coalesce(after < threshold, F.lit(False)),
            }
        )
        .filter(F.col("dsci") >= threshold)
        .withColumn("episode", run_id("fips", "map_date", DAYS_PER_WEEK))
        .groupBy("fips", "episode")
        .agg(
            F.min("map_date").alias("start_date"),
            F.count("*").cast("int").alias("week_count"),
            F.bool_or("begins").alias("began"),
            F.bool_or("ends").alias("ended"),
        )
        .filter("began")
        .drop("episode", "began")
    )


def episode_survival_curve(episodes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of episode duration for each onset quarter.

    Episodes that are ongoing or reach a missing week are right-censored: they count only for the durations they are
    known to have exceeded. Treating them as ended would underestimate drought duration.
    """
    duration_window = Window.partitionBy("start_quarter").orderBy("week_count")
    following_window = duration_window.rowsBetween(1, Window.unboundedFollowing)
    conditional_survival = F.col("continued") / (F.col("continued") + F.col("ended"))
    return (
        episodes.groupBy(F.quarter("start_date").alias("start_quarter"), "week_count")
        .agg(F.count_if("ended").alias("ended"), F.count("*").alias("episodes"))
        .withColumn("continued", F.zeroifnull(F.sum("episodes").over(following_window)))
        .filter("ended > 0")
        .withColumn(
            "share_lasting_longer",
            F.product(conditional_survival).over(duration_window),
        )
        .drop("episodes")
    )


def band_transitions(drought: DataFrame, horizon_weeks: int = 4) -> DataFrame:
    """Compute per-state counts and shares of county DSCI band transitions over exactly ``horizon_weeks`` weeks."""
    from_band_window = Window.partitionBy("state", "from_band")
    return (
        filter_valid_weeks(drought)
        .withColumn("from_band", dsci_band())
        .withColumn(
            "to_band",
            value_at_offset(
                "from_band", "fips", "map_date", DAYS_PER_WEEK * horizon_weeks
            ),
        )
        .filter("to_band IS NOT NULL")
        .groupBy("state", "from_band", "to_band")
        .agg(F.count("*").alias("county_weeks"))
        .withColumn(
            "share",
            F.col("county_weeks") / F.sum("county_weeks").over(from_band_window),
        )
    )


def _land_areas(counties: DataFrame) -> DataFrame:
    """Return the land ``area`` in square metres for each county FIPS code."""
    by_fips = counties.filter("aland > 0").groupBy(F.col("geoid").alias("fips"))
    return by_fips.agg(F.max("aland").cast("double").alias("area"))
