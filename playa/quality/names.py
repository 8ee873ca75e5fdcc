"""County name checks. The name is the only join key between the feeds, so a spelling mismatch silently drops rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.functions.names import fold_name
from playa.operators.columns import union_with_label
from playa.operators.fuzzy import fuzzy_join
from playa.operators.ranking import first_per_key
from playa.scratch import materialize_concurrently


def find_unmatched_names(
    drought: DataFrame, weather: DataFrame, counties: DataFrame
) -> DataFrame:
    """Find county names missing from at least one of the three silver tables, with the affected row counts."""
    names_by_source = union_with_label(
        "source",
        drought=drought.selectExpr("county AS county_name"),
        weather=weather.select("county_name"),
        counties=counties.select("county_name"),
    )
    return (
        names_by_source.groupBy("county_name")
        .agg(
            F.expr("count_if(source = 'drought') AS drought_rows"),
            F.expr("count_if(source = 'weather') AS weather_rows"),
            F.expr("any(source = 'counties') AS in_counties"),
        )
        .filter("drought_rows = 0 OR weather_rows = 0 OR NOT in_counties")
    )


def suggest_names(drought: DataFrame, counties: DataFrame) -> DataFrame:
    """Suggest the most similar county in the same state for each drought feed name missing from the county table.

    Names are normalized with :func:`fold_name` before comparison. The maximum edit distance is two.
    """
    unmatched = (
        drought.select("state", "county")
        .distinct()
        .join(counties.selectExpr("county_name AS county"), "county", "left_anti")
        .withColumn("probe", fold_name("county"))
    )
    candidates = (
        counties.withColumn("candidate", fold_name("county_name"))
        .groupBy("state", "candidate")
        .agg(F.min("county_name").alias("suggested_name"))
    )
    unmatched, candidates = materialize_concurrently(unmatched, candidates)

    # Most names match exactly after normalization and can skip the fuzzy join.
    exact_matches = candidates.selectExpr(
        "state", "candidate AS probe", "candidate", "0 AS edit_count"
    )
    fuzzy_matches = fuzzy_join(
        unmatched.join(exact_matches, ["state", "probe"], "left_anti"),
        candidates,
        ["state"],
    )
    matches = exact_matches.unionByName(fuzzy_matches).join(
        candidates, ["state", "candidate"]
    )
    best_matches = first_per_key(
        matches, ["state", "probe"], ["edit_count", "suggested_name"]
    )
    suggestions = unmatched.join(best_matches, ["state", "probe"], "left")
    return suggestions.select("state", "county", "suggested_name", "edit_count")
