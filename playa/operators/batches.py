"""Split historical data into batches by arrival time to simulate incremental loads."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import instant


def split_at_boundaries(
    df: DataFrame, arrival_col: str, *boundaries: datetime
) -> list[DataFrame]:
    """Split ``df`` at the ascending ``boundaries``, each of which starts a batch. Every row is in exactly one batch."""
    predicates = [
        F.lit(False),
        *(F.col(arrival_col) < instant(boundary) for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time intervals, in arrival order. Some batches may be empty."""
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if start is None:
        return [df] * num_batches
    return split_at_boundaries(
        df,
        arrival_col,
        *(start + (end - start) * i / num_batches for i in range(1, num_batches))
    )
