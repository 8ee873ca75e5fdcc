"""Load append-only silver tables and publish their gold view directly in any catalog configured in the session."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.operators.columns import quoted, union_with_label
from playa.plans.drought import clean_records
from playa.plans.gold import build_gold_sql
from playa.plans.weather import normalize_county_fetches
from playa.tables.specs import DROUGHT_COLUMNS, WEATHER


class CatalogUnavailableError(RuntimeError):
    """Raised when the configured catalog or table format is not available in the session."""


@dataclass(frozen=True)
class CatalogTarget:
    """Target catalog settings. If ``location`` is unset, the catalog's default database location is used."""

    database: str
    catalog: str = "spark_catalog"
    table_format: str = "parquet"
    location: str | None = None


class CatalogSilver:
    """Manage the ``drought``, ``weather`` and ``counties`` tables and the ``gold`` view.

    Commits are handled by the table format.
    """

    def __init__(self, spark: SparkSession, target: CatalogTarget):
        self.spark, self.target = spark, target
        self._database = f"{quoted(target.catalog)}.{quoted(target.database)}"
        self._require_target()
        sql_args = [target.location] if target.location else []
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} {'LOCATION ?' if sql_args else ''}",
            sql_args,
        )

    def name_of(self, source: str) -> str:
        return f"{self._database}.{source}"

    def append_drought(self, records: DataFrame) -> None:
        self._append(
            "drought",
            clean_records(records).select(*DROUGHT_COLUMNS),
            "fips",
            "map_date",
        )

    def append_weather(self, raw_weather: DataFrame) -> None:
        self._append(
            "weather",
            normalize_county_fetches(raw_weather).drop(*WEATHER.version),
            "county_name",
            "date",
        )

    def replace_counties(self, counties: DataFrame) -> None:
        county_points = counties.select("county_name", "lat", "lon").hint("rebalance")
        county_points.write.saveAsTable(
            self.name_of("counties"), self.target.table_format, "overwrite"
        )

    def publish_gold(self) -> None:
        gold_sql = build_gold_sql(self.name_of("drought"), self.name_of("weather"))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of('gold')} AS {gold_sql}")

    def inventory(self) -> DataFrame:
        """Query the catalog for the row count, distinct county count and latest date per source and year."""
        exprs_by_source = {
            "drought": ("year", "county", "map_date"),
            "weather": ("year", "county_name", "date"),
            "counties": ("int(NULL)", "county_name", "date(NULL)"),
            "gold": ("year(map_date)", "county", "map_date"),
        }
        dfs_by_source = {
            source: self.spark.table(self.name_of(source))
            .selectExpr(*exprs)
            .toDF("year", "county", "date")
            for source, exprs in exprs_by_source.items()
        }
        return (
            union_with_label("source", **dfs_by_source)
            .groupBy("source", "year")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("county").alias("county_count"),
                F.max("date").alias("latest_date"),
            )
        )

    def _append(
        self, source: str, df: DataFrame, county_col: str, date_col: str
    ) -> None:
        """Append ``df`` to a table partitioned by year.

        ``saveAsTable`` resolves columns by name and creates the table if needed, in both V1 and V2 catalogs.
        """
        sorted_df = df.hint("rebalance", "year", county_col).sortWithinPartitions(
            "year", county_col, date_col
        )
        sorted_df.write.saveAsTable(
            self.name_of(source), self.target.table_format, "append", partitionBy="year"
        )

    def _require_target(self) -> None:
        catalog = self.target.catalog
        table_format = self.target.table_format
        if catalog != "spark_catalog" and not self.spark.conf.get(
            f"spark.sql.catalog.{catalog}", None
        ):
            raise CatalogUnavailableError(
                f"the session has no catalog {catalog!r}; set spark.sql.catalog.{catalog}"
            )
        try:
            self.spark.read.format(table_format).schema("probe int").load([])
        except (Py4JJavaError, PySparkException) as error:
            # An installed format may still reject an empty path list, so ignore other errors.
            if "DATA_SOURCE_NOT_FOUND" in str(error):
                raise CatalogUnavailableError(
                    f"the session has no table format {table_format!r}"
                ) from error
