"""Emit alerts when a county enters or leaves severe drought."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playa.functions.dates import from_micros, to_micros
from playa.plans.drought import SEVERE_DSCI, clean_records, dsci_in_range
from playa.schemas import BIGINT, INT, STRING, struct_of
from playa.scratch import cached
from playa.streaming.runner import process_available_batches
from playa.tables import Lakehouse
from playa.tables.specs import DROUGHT_ALERTS

# Hysteresis: the recovery threshold is well below the entry threshold to prevent alerts from flapping.
RECOVERY_THRESHOLD_DSCI = 200

_STATE_SCHEMA = "latest_day int, severe boolean"
_ALERT_SCHEMA = struct_of(
    fips=STRING, day=INT, dsci=INT, landed_at=BIGINT, alert=STRING
)


def raise_alerts(lake: Lakehouse, records: DataFrame) -> None:
    """Append ``enter`` and ``leave`` alerts from raw records arriving in ``landed_at`` order.

    Only a week later than any already seen for the county can trigger an alert. Revisions and late-arriving
    weeks are ignored, so alerts are never retracted. State is limited to two values per county.
    """
    # Pass dates and timestamps to pandas as integers, since its nanosecond timestamps overflow in 2262.
    weekly_df = (
        clean_records(records)
        .where(dsci_in_range())
        .select(
            "fips",
            F.unix_date("map_date").alias("day"),
            "dsci",
            to_micros("landed_at").alias("landed_at"),
        )
    )
    alerts_df = (
        weekly_df.mapInPandas(_drop_revisions, weekly_df.schema)
        .groupBy("fips")
        .applyInPandasWithState(
            _update_county_state,
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "map_date": F.date_from_unix_date("day"),
                "landed_at": from_micros(F.col("landed_at")),
            }
        )
        .withColumn("year", F.year("map_date"))
        .drop("day")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            lake.table(DROUGHT_ALERTS).append_new(batch_df)

    process_available_batches(lake, "drought_alerts", alerts_df, write_batch)


def _drop_revisions(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk before the shuffle, so frequently resent county-weeks do not cause skew."""
    for chunk in chunks:
        yield chunk.sort_values(
            ["landed_at", "dsci"], ascending=[True, False]
        ).drop_duplicates(["fips", "day"])


def _update_county_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_day, is_severe = state.getOption or (None, False)
    alerts = []
    for landed_at, day, dsci in _get_first_arrivals(chunks):
        if latest_day is not None and day <= latest_day:
            continue
        latest_day, was_severe = day, is_severe
        is_severe = dsci >= (RECOVERY_THRESHOLD_DSCI if was_severe else SEVERE_DSCI)
        if is_severe != was_severe:
            alerts.append(
                (*key, day, dsci, landed_at, "enter" if is_severe else "leave")
            )
    state.update((latest_day, is_severe))
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERT_SCHEMA.names)


def _get_first_arrivals(chunks: Iterator[pd.DataFrame]) -> list[tuple[int, int, int]]:
    """Return a county's earliest record per week, in arrival order. Memory is bounded by the number of weeks."""
    earliest_by_day = {}
    for chunk in chunks:
        for landed_at, day, dsci in zip(
            chunk["landed_at"], chunk["day"], chunk["dsci"], strict=True
        ):
            sort_key = (landed_at, -dsci)
            earliest_by_day[day] = min(sort_key, earliest_by_day.get(day, sort_key))
    return sorted(
        (landed_at, day, -negated_dsci)
        for day, (landed_at, negated_dsci) in earliest_by_day.items()
    )
