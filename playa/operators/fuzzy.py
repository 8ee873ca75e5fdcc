"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs.

Each candidate string is split into six segments. Two edits affect at most two segments, so a probe within
two edits contains the other four unchanged, shifted by at most one position per edited segment. Both sides
emit a signature for every pair of omitted segments. A signature covers two thirds of a string's characters,
and only strings that share one are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_NUM_SEGMENTS = 6


def fuzzy_join(
    probes_df: DataFrame, candidates_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``probe`` and ``candidate`` pairs within ``MAX_EDITS`` edits, with their ``edit_count``."""
    return (
        _build_signatures(probes_df, group_cols, "probe", shift=1)
        .join(
            _build_signatures(candidates_df, group_cols, "candidate", shift=0),
            [*group_cols, "signature"],
        )
        .select(
            *group_cols,
            "probe",
            "candidate",
            F.levenshtein("probe", "candidate", MAX_EDITS).alias("edit_count")
        )
        .filter("edit_count >= 0")
        .distinct()
    )


def _build_signatures(
    df: DataFrame, group_cols: Sequence[str], text_col: str, shift: int
) -> DataFrame:
    """Hash each string without segments ``a`` and ``b``, allowing each one's length to vary by up to ``shift``."""
    a, b, growth_a, growth_b = map(F.col, ["a", "b", "growth_a", "growth_b"])
    original_length = F.length(text_col) - growth_a - growth_b

    def segment_start(segment: Column) -> Column:
        return (segment * original_length / _NUM_SEGMENTS).cast("int")

    def explode_range(start: Column | int, end: int) -> Column:
        return F.explode(F.sequence(F.lit(start), F.lit(end)))

    prefix = F.left(text_col, segment_start(a))
    middle = F.substr(
        text_col,
        segment_start(a + 1) + growth_a + 1,
        segment_start(b) - segment_start(a + 1),
    )
    suffix = F.right(text_col, original_length - segment_start(b + 1))
    return (
        df.select(*group_cols, text_col)
        .distinct()
        .withColumn("growth_a", explode_range(-shift, shift))
        .withColumn("growth_b", explode_range(-shift, shift))
        .withColumn("a", explode_range(0, _NUM_SEGMENTS - 2))
        .withColumn("b", explode_range(a + 1, _NUM_SEGMENTS - 1))
        .select(
            *group_cols,
            text_col,
            F.xxhash64(original_length, a, b, prefix, middle, suffix).alias("signature")
        )
    )
