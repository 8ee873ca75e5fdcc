"""Silver loads that can run concurrently with each other and with gold readers."""

from pyspark.sql import DataFrame

from playa.concurrency import run_concurrently
from playa.plans.drought import clean_records
from playa.plans.gold import build_gold_sql, build_weekly_gold
from playa.plans.weather import get_fetches_with_county
from playa.tables import Lakehouse
from playa.tables.inbox import Inbox
from playa.tables.specs import DROUGHT, WEATHER

LIVE_GOLD_VIEW = "gold_weekly_live"


class SharedSilver:
    """Keyed silver tables with writes staged in inboxes, and a gold view in which each batch appears atomically."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.drought = Inbox(lake, DROUGHT)
        self.weather = Inbox(lake, WEATHER)
        live_tables = (
            lake.name_of(inbox.live_source) for inbox in (self.drought, self.weather)
        )
        lake.create_view(LIVE_GOLD_VIEW, build_gold_sql(*live_tables), replace=False)

    def load_drought(self, records: DataFrame) -> None:
        self.drought.submit(clean_records(records))

    def load_weather(self, fetches: DataFrame) -> None:
        self.weather.submit(get_fetches_with_county(fetches))

    def gold(self) -> DataFrame:
        """Return a snapshot of the live view's rows, avoiding the view's full shuffle of the silver tables."""
        return build_weekly_gold(self.drought.read(), self.weather.read())

    def merge_pending(self) -> None:
        """Merge the staged batches into the keyed tables. This does not change gold query results."""
        run_concurrently(
            self.lake.spark, self.drought.merge_pending, self.weather.merge_pending
        )
