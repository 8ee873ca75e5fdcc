"""Change detection for incremental loads, without shuffling the feed's rows.

Each run records a row count and checksum per arrival date. The next run resumes from the earliest date that
differs, so late-arriving rows with old timestamps are still loaded. If another writer has modified silver
in the meantime, the ledger entries are invalidated and the whole feed is reprocessed.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.config import ARRIVAL_COLUMNS
from playa.operators.columns import quoted, union_by_name
from playa.scratch import materialize
from playa.tables import Lakehouse
from playa.tables.specs import (
    DROUGHT,
    DROUGHT_REJECTS,
    DROUGHT_VERSIONS,
    LOADED_ARRIVALS,
    STATION_DAYS,
    WEATHER,
)

# Feeds that support incremental loads, mapped to their target tables.
_TARGETS = {
    "county_weather": (WEATHER,),
    "drought_records": (DROUGHT, DROUGHT_VERSIONS, DROUGHT_REJECTS),
    "station_days": (STATION_DAYS,),
}


class ArrivalLedger:
    """Track incremental load state for a single run against ``lake``."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.table = lake.table(LOADED_ARRIVALS)
        self._seen: dict[str, DataFrame] = {}

    def unloaded(self, feed: str, df: DataFrame) -> DataFrame:
        """Return the rows on or after the earliest arrival date that changed since the last successful run."""
        if feed not in _TARGETS:
            return df
        arrival_ts = F.col(ARRIVAL_COLUMNS[feed])
        arrival_day = F.unix_date(F.to_date(arrival_ts)).alias("day")
        daily_stats = df.groupBy(arrival_day).agg(
            F.count("*").alias("row_count"), _checksum(df).alias("checksum")
        )
        self._seen[feed] = daily_stats = materialize(daily_stats)
        loaded_stats = self.table.read().filter(
            (F.col("feed") == feed) & (F.col("silver") == self._silver(feed))
        )
        (start_day,) = (
            daily_stats.join(loaded_stats, daily_stats.columns, "left_anti")
            .agg(F.min("day"))
            .first()
        )
        return (
            df.limit(0)
            if start_day is None
            else df.filter(arrival_ts >= F.date_from_unix_date(F.lit(start_day)))
        )

    def commit(self) -> None:
        """Mark all rows passed to :meth:`unloaded` as loaded."""
        feed_stats = [
            daily_stats.withColumns(
                {"feed": F.lit(feed), "silver": F.lit(self._silver(feed))}
            )
            for feed, daily_stats in self._seen.items()
        ]
        new_entries = union_by_name(feed_stats).select(*LOADED_ARRIVALS.schema.names)
        stored_entries = self.table.read()
        if not new_entries.exceptAll(stored_entries).isEmpty():
            self.table.replace(new_entries)

    def _silver(self, feed: str) -> str:
        folders = [
            folder
            for spec in _TARGETS[feed]
            for folder in self.lake.table(spec).folders()
        ]
        return hashlib.sha256("\n".join(folders).encode()).hexdigest()


def _checksum(df: DataFrame) -> Column:
    """Build an order-independent checksum. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    columns = [F.col(quoted(name)) for name in df.columns]
    return F.sum(
        F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    ).cast("string")
