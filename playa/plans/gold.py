"""Gold layer: the drought index joined with weather.

The join keys are the exact county name and ``map_date``. ``year`` is never a join key, because it
differs between the two sides in the week that spans New Year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.functions.names import padded_code
from playa.operators.ranking import first_per_key, prefix_with_hash
from playa.operators.series import as_of_join
from playa.plans.drought import filter_valid_weeks
from playa.schemas import MAIN_MEASURES
from playa.tables.specs import GOLD_MEASURES

# The four weekly aggregates, keyed by short name. Gold publishes them as GOLD_MEASURES.
WEEKLY_AGGREGATES = {
    "precipitation": "sum(precipitation)",
    "temperature": "avg(temperature_average)",
    "wind_speed": "avg(wind_speed)",
    "pressure": "avg(pressure)",
}
_GOLD_AGGREGATES = [
    f"{sql} AS {name}"
    for sql, name in zip(WEEKLY_AGGREGATES.values(), GOLD_MEASURES, strict=True)
]

_GOLD_SQL = """
SELECT d.county, d.map_date, d.dsci,
       w.weekly_percipitation * d.copies AS weekly_percipitation,
       w.weekly_avg_temperature, w.weekly_avg_winspeed, w.weekly_avg_pressure
FROM (SELECT map_date, county, dsci, count(*) AS copies FROM {drought} GROUP BY map_date, county, dsci) d
JOIN (SELECT map_date, county_name, {figures} FROM {weather} GROUP BY map_date, county_name) w
  ON w.map_date = d.map_date AND w.county_name = d.county
"""


def gold_aggregates() -> list[Column]:
    """Return the four gold aggregate expressions over silver weather rows."""
    return [F.expr(sql) for sql in _GOLD_AGGREGATES]


def build_gold_sql(drought_table: str, weather_table: str) -> str:
    """Build the gold SQL query over two silver tables; see :func:`build_weekly_gold`."""
    return _GOLD_SQL.format(
        drought=drought_table,
        weather=weather_table,
        figures=", ".join(_GOLD_AGGREGATES),
    )


def build_weekly_gold(
    drought: DataFrame, weather: DataFrame, offset_weeks: int = 0
) -> DataFrame:
    """Join each county's DSCI to the weather for the week starting ``offset_weeks`` before its map date.

    The result is equivalent to joining drought rows to daily weather and then aggregating, so a duplicated
    drought row doubles the precipitation. To avoid the join fan-out, each side is pre-aggregated and the sum
    is multiplied by the number of copies.
    """
    # Pass projections, because ``sql`` uncaches any DataFrame passed to it.
    drought_index = drought.select("county", "map_date", "dsci")
    daily_weather = weather.select("county_name", "map_date", *MAIN_MEASURES)
    if offset_weeks:
        daily_weather = daily_weather.withColumn(
            "map_date", F.date_add("map_date", DAYS_PER_WEEK * offset_weeks)
        )
    return drought.sparkSession.sql(
        build_gold_sql("{indexes}", "{days}"), indexes=drought_index, days=daily_weather
    )


def recover_weeks_by_fips(
    drought: DataFrame, weather: DataFrame, counties: DataFrame
) -> DataFrame:
    """Recover drought rows dropped from gold by a county name mismatch, joining them to weather via FIPS code.

    Gold drops a row if its county name has no weather that week. ``matched_name`` comes from the county table.
    """
    weekly_weather = weather.groupBy("county_name", "map_date").agg(*gold_aggregates())
    name_lookup = counties.groupBy(padded_code("geoid").alias("code")).agg(
        F.min("county_name").alias("matched_name")
    )
    return (
        drought.join(name_lookup, padded_code("fips") == F.col("code"))
        .filter("county <> matched_name")
        .join(
            weekly_weather.selectExpr("county_name AS county", "map_date"),
            ["county", "map_date"],
            "left_anti",
        )
        .join(
            weekly_weather.withColumnRenamed("county_name", "matched_name"),
            ["matched_name", "map_date"],
        )
        .select("fips", "map_date", "county", "matched_name", "dsci", *GOLD_MEASURES)
    )


def build_weekly_panel(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per FIPS code and valid week, left-joined to weekly weather and its ``day_count``."""
    aggregates = [F.expr(sql).alias(name) for name, sql in WEEKLY_AGGREGATES.items()]
    weekly_weather = weather.groupBy(
        "map_date", F.col("county_name").alias("county")
    ).agg(F.count("*").cast("int").alias("day_count"), *aggregates)
    return (
        filter_valid_weeks(drought)
        .join(weekly_weather, ["map_date", "county"], "left")
        .select(
            "fips",
            "map_date",
            "state",
            "county",
            "dsci",
            "day_count",
            *WEEKLY_AGGREGATES,
        )
        .fillna({"day_count": 0})
    )


def normalize_panel_fips(panel: DataFrame) -> DataFrame:
    """Zero-pad FIPS codes. If a week has both padded and unpadded forms of a code, keep the already padded row."""
    deduplicated = first_per_key(
        panel, [padded_code("fips"), "map_date"], [F.length("fips").desc()]
    )
    return deduplicated.withColumn("fips", padded_code("fips"))


def join_index_as_of(weather: DataFrame, drought: DataFrame) -> DataFrame:
    """Join each county-day to the latest DSCI on or before that date, with no lookback limit."""
    drought_index = first_per_key(
        drought, prefix_with_hash(["map_date", "county"]), ["fips"]
    ).selectExpr(
        "county AS county_name", "map_date AS date", "map_date AS index_date", "dsci"
    )
    daily_weather = weather.select(
        "county_name", "date", "precipitation", "temperature_average"
    )
    joined = as_of_join(daily_weather, drought_index, "county_name", "date")
    return joined.withColumn("index_age_days", F.datediff("date", "index_date"))
