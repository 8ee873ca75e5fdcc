"""Deduplicate rows by id before the id is used as a join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.operators.columns import quoted
from playa.operators.ranking import first_per_key
from playa.operators.sizing import apply_by_group_size


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", ids: DataFrame | None = None
) -> DataFrame:
    """Keep one row per ``key``, choosing the one whose JSON sorts first. All rows with a null key are kept.

    Only the keys are shuffled unless there are duplicates. Pass ``ids`` to read them from a cheaper source than ``df``.
    """
    counts_df = (df if ids is None else ids).select(key).dropna().groupBy(key).count()

    def keep_first(duplicates_df: DataFrame) -> DataFrame:
        # Pack each row into a struct so the ranking column cannot overwrite an input column with the same name.
        packed_df = duplicates_df.select(
            F.col(key).alias("id"), F.struct("*").alias("row")
        )
        return first_per_key(packed_df, ["id"], [F.to_json("row")]).select("row.*")

    deduped_df = apply_by_group_size(
        df,
        counts_df.filter("count > 1").select(key),
        small=lambda x: x,
        large=keep_first,
    )
    return deduped_df.select(*map(quoted, df.columns))
