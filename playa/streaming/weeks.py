"""Running and final weekly aggregates over a stream of weather fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.functions.dates import DAYS_PER_WEEK, map_week, utc_midnight
from playa.operators.columns import union_by_name
from playa.plans.gold import gold_aggregates
from playa.plans.weather import deduplicate_county_days, get_fetches_with_county
from playa.scratch import cached
from playa.streaming.runner import process_available_batches
from playa.tables import Lakehouse
from playa.tables.specs import (
    CLOSED_WEEKS,
    EXPIRED_WEEK_DAYS,
    LATE_WEATHER,
    OPEN_DAYS,
    RUNNING_WEEKS,
)

ALLOWED_LATENESS_DAYS = 14


def maintain_running_weeks(
    lake: Lakehouse, fetches: DataFrame, forget_after_days: int | None = None
) -> None:
    """Upsert the county-week aggregates changed by each micro-batch, counting late and duplicate fetches.

    This requires one state row per county-week. ``forget_after_days`` bounds the state with a watermark: a week
    that ended that many days before the latest observation date is evicted, and later fetches for it are quarantined.
    """
    daily_df = get_fetches_with_county(fetches)
    group_keys = ["county_name", "map_date"]
    if forget_after_days is not None:
        daily_df = daily_df.withColumn("midnight", utc_midnight("date")).withWatermark(
            "midnight", f"{forget_after_days} days"
        )
        group_keys.append(map_week("midnight"))
    weekly_df = (
        daily_df.groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"), *gold_aggregates())
        .withColumn("year", F.year("map_date"))
        .drop("window")
    )

    def write_batch(updated_df: DataFrame, _: int) -> None:
        with cached(updated_df):
            lake.table(RUNNING_WEEKS).merge(updated_df)

    def write_and_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        """Upsert updated weeks and quarantine fetches the watermark dropped: those whose week was not updated."""
        with cached(batch_df):
            updated_df, fetched_df = (
                batch_df.filter(F.isnotnull(col)).select(f"{col}.*")
                for col in ("week", "day")
            )
            lake.table(RUNNING_WEEKS).merge(updated_df)
            late_df = fetched_df.join(
                updated_df, ["county_name", "map_date"], "left_anti"
            )
            lake.table(EXPIRED_WEEK_DAYS).append_new(
                late_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )

    if forget_after_days is None:
        process_available_batches(
            lake, "running_weeks", weekly_df, write_batch, output_mode="update"
        )
    else:
        streams = [
            weekly_df.selectExpr("struct(*) AS week"),
            get_fetches_with_county(fetches).selectExpr("struct(*) AS day"),
        ]
        process_available_batches(
            lake,
            "running_weeks",
            union_by_name(streams),
            write_and_quarantine,
            output_mode="update",
        )


def publish_closed_weeks(
    lake: Lakehouse, fetches: DataFrame, wait_days: int = ALLOWED_LATENESS_DAYS
) -> None:
    """Publish each county-week once, ``wait_days`` after it ends, and quarantine later fetches.

    Fetches should arrive ordered by ``fetched_at``, which the job uses as the current time. A watermark is
    unsuitable: lateness would depend on micro-batch boundaries, and on event time rather than arrival time.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_weeks(lake, batch_df, batch_id, wait_days)

    process_available_batches(lake, "closed_weeks", fetches, write_batch)


def close_weeks(
    lake: Lakehouse,
    fetches: DataFrame,
    batch_id: int,
    wait_days: int = ALLOWED_LATENESS_DAYS,
) -> None:
    """Process one micro-batch for :func:`publish_closed_weeks`.

    Closed weeks are published before their rows are removed from the open-days table, so a failure loses no data.
    """
    closed_table = lake.table(CLOSED_WEEKS)
    open_table = lake.table(OPEN_DAYS)
    late_table = lake.table(LATE_WEATHER)
    (as_of_date,) = fetches.agg(F.to_date(F.max("fetched_at")).cast("string")).first()
    if as_of_date is None:
        return
    (last_published,) = (
        closed_table.read()
        .filter(F.col("batch_id") < batch_id)
        .agg(F.max("map_date").cast("string"))
        .first()
    )
    cutoff_date = F.date_add("map_date", DAYS_PER_WEEK + wait_days)
    is_late = F.to_date("fetched_at") >= cutoff_date
    if last_published:
        # An out-of-order fetch is also late if its week is already published, even if fetched before the cutoff.
        is_late |= F.col("map_date") <= last_published
    daily_df = get_fetches_with_county(fetches)
    on_time_df = open_table.read().unionByName(
        daily_df.filter(~is_late), allowMissingColumns=True
    )
    with cached(deduplicate_county_days(on_time_df)) as deduplicated_df:
        weekly_df = (
            deduplicated_df.filter(cutoff_date <= as_of_date)
            .groupBy("county_name", "map_date")
            .agg(F.count("*").cast("int").alias("day_count"), *gold_aggregates())
            .withColumn("year", F.year("map_date"))
        )
        batch_id_col = F.lit(batch_id).cast("bigint")
        run_concurrently(
            lake.spark,
            lambda: closed_table.append_new(
                weekly_df.withColumn("batch_id", batch_id_col)
            ),
            lambda: late_table.append_new(
                daily_df.filter(is_late).withColumn("batch_id", batch_id_col)
            ),
        )
        open_table.replace(deduplicated_df.filter(cutoff_date > as_of_date))
