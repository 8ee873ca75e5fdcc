"""Track revisions to source data after its initial publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.operators.ordered import build_validity_periods
from playa.operators.ranking import first_per_key
from playa.plans.counties import SNAPSHOT_KEY, get_accepted_snapshots, get_snapshot_rows

# Well above the floating-point error from summing the same values in a different order.
_RAIN_TOLERANCE_INCHES = 1e-9


def build_index_history(clean_drought: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each county's weekly index. Resending the same value creates no new version."""
    index_by_load = clean_drought.groupBy("fips", "map_date", "landed_at").agg(
        F.max("dsci").alias("dsci")
    )
    return build_validity_periods(
        index_by_load, ["fips", "map_date"], "landed_at", "dsci"
    ).selectExpr(
        "fips",
        "map_date",
        "version_no",
        "dsci",
        "bigint(dsci) - previous_value AS dsci_change",
        "valid_from",
        "valid_to",
    )


def find_duplicate_impact(appended_gold: DataFrame, keyed_gold: DataFrame) -> DataFrame:
    """Find append-only gold rows ``superseded`` in keyed gold, or with precipitation ``distorted`` by duplicates."""
    join_keys = ["county", "map_date", "dsci"]
    appended_precip = F.col("precipitation_as_appended")
    keyed_precip = F.col("precipitation_keyed")
    is_same = appended_precip.eqNullSafe(keyed_precip) | (
        F.abs(appended_precip - keyed_precip) < _RAIN_TOLERANCE_INCHES
    )
    effect = (
        F.when(F.isnull("is_current"), "superseded")
        .when(is_same, None)
        .otherwise("distorted")
    )
    current = keyed_gold.selectExpr(
        *join_keys, "weekly_percipitation AS precipitation_keyed", "true AS is_current"
    )
    return (
        appended_gold.selectExpr(
            *join_keys, "weekly_percipitation AS precipitation_as_appended"
        )
        .join(current, join_keys, "left")
        .select(*join_keys, effect.alias("effect"), appended_precip, keyed_precip)
        .filter("effect IS NOT NULL")
    )


def diff_snapshots(county_attributes: DataFrame) -> DataFrame:
    """Return the counties added, removed, renamed or moved between each state's consecutive accepted snapshots."""
    state_window = Window.partitionBy("state").orderBy("snapshot_at")
    snapshots = get_accepted_snapshots(county_attributes).withColumns(
        {
            "previous_at": F.lag("snapshot_at").over(state_window),
            "next_at": F.lead("snapshot_at").over(state_window),
        }
    )
    tracked_cols = ("county_name", "lat", "lon")
    counties = first_per_key(
        get_snapshot_rows(county_attributes, snapshots).filter("geoid IS NOT NULL"),
        [*SNAPSHOT_KEY, "geoid"],
        [F.asc_nulls_last(name) for name in tracked_cols],
    ).withColumn("details", F.struct(*tracked_cols))
    new = counties.filter("previous_at IS NOT NULL").selectExpr(
        *SNAPSHOT_KEY, "geoid", "details AS new"
    )
    old = counties.filter("next_at IS NOT NULL").selectExpr(
        "state", "next_at AS snapshot_at", "geoid", "details AS old"
    )
    change_type_sql = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN NOT old.county_name <=> new.county_name THEN 'renamed'
                     WHEN NOT old <=> new THEN 'moved' END"""
    return (
        new.join(old, [*SNAPSHOT_KEY, "geoid"], "full")
        .selectExpr(
            *SNAPSHOT_KEY,
            "geoid",
            f"{change_type_sql} AS change_type",
            "old.county_name AS old_name",
            "new.county_name AS new_name",
        )
        .filter("change_type IS NOT NULL")
    )
