"""End-to-end pipeline from raw files to the gold view.

Every step is idempotent. To recover from a failure, rerun either the whole pipeline or the failed step
and those after it.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playa.config import Config
from playa.jobs import counties, drought, estimates, gold, weather
from playa.jobs.bronze import land_objects, new_objects
from playa.tables import Lakehouse
from playa.tables.specs import (
    BRONZE_COUNTIES,
    BRONZE_DROUGHT,
    SPECS_BY_SOURCE,
    MERGED_OBJECTS,
)

Step = Callable[[Lakehouse, Config], object]

logger = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when the pipeline fails at ``step``. All earlier steps have completed."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step {step!r} failed: {cause}")
        self.step = step


def run(spark: SparkSession, config: Config) -> Lakehouse:
    """Run the configured steps in order, stopping at the first failure."""
    if unknown_steps := [step for step in config.steps if step not in STEPS]:
        raise ValueError(f"unknown steps {unknown_steps}; choose from {list(STEPS)}")
    if not config.steps:
        raise ValueError("the configuration lists no step")
    lake = config.open_lakehouse(spark)
    for step in config.steps:
        logger.info("running %s", step)
        try:
            STEPS[step](lake, config)
        except Exception as error:
            raise StepFailedError(step, error) from error
    logger.info("all %d steps are complete", len(config.steps))
    return lake


def _land_drought(lake: Lakehouse, config: Config) -> None:
    land_objects(
        lake.table(BRONZE_DROUGHT),
        config.objects(lake.spark, "drought_objects", "json"),
    )


def _load_drought(lake: Lakehouse, config: Config) -> None:
    """Parse and merge only unprocessed objects, then mark them as merged."""
    merged_table = lake.table(MERGED_OBJECTS)
    objects_df = new_objects(lake.table(BRONZE_DROUGHT).read(), merged_table)
    drought.merge_objects(lake, objects_df)
    merged_table.append(objects_df.select("object_key"))


def _land_counties(lake: Lakehouse, config: Config) -> None:
    land_objects(
        lake.table(BRONZE_COUNTIES),
        config.objects(lake.spark, "county_archives", "zip"),
    )


def _load_counties(lake: Lakehouse, _: Config) -> None:
    counties.load_archives(lake, lake.table(BRONZE_COUNTIES).read())


def _load_weather(lake: Lakehouse, config: Config) -> None:
    stations, station_days = (
        config.feed(lake.spark, name) for name in ("stations", "station_days")
    )
    estimates.merge_station_days(
        lake, stations, station_days, SPECS_BY_SOURCE[config.county_points]
    )


def _publish_gold(lake: Lakehouse, _: Config) -> None:
    gold.publish_view(lake)


def _make_feed_step(
    feed_name: str, loader: Callable[[Lakehouse, DataFrame], object]
) -> Step:
    return lambda lake, config: loader(lake, config.feed(lake.spark, feed_name))


STEPS: dict[str, Step] = {
    "land_drought": _land_drought,
    "load_drought": _load_drought,
    "land_counties": _land_counties,
    "load_counties": _load_counties,
    "load_weather": _load_weather,
    "publish_gold": _publish_gold,
    "update_counties": lambda lake, _: counties.apply_archives(
        lake, lake.table(BRONZE_COUNTIES).read()
    ),
    "load_snapshots": _make_feed_step("county_attributes", counties.load_attributes),
    "load_records": _make_feed_step("drought_records", drought.load_records),
    "load_fetches": _make_feed_step("county_weather", weather.upsert_fetches),
}
