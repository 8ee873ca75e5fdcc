"""Schema validation and alignment helpers."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema; ``column`` is the first mismatched column."""

    def __init__(self, column: str, problem: str):
        super().__init__(f"column {column!r} {problem}")
        self.column = column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    for name in names:
        if name not in rows.columns:
            raise SchemaMismatchError(name, "is missing")


def require_schema(
    rows: DataFrame, schema: StructType, optional_cols: Collection[str] = ()
) -> None:
    """Validate that ``rows`` has the columns and types of ``schema``, in any order, and no extra columns."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    for name, dtype in rows.dtypes:
        if name not in expected_types:
            raise SchemaMismatchError(name, "is not in the table")
        if dtype != expected_types[name]:
            raise SchemaMismatchError(
                name, f"is {dtype}, but the table holds {expected_types[name]}"
            )
        if rows.columns.count(name) > 1:
            raise SchemaMismatchError(name, "is given twice")
    require_columns(
        rows, (name for name in expected_types if name not in optional_cols)
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, optional_cols: Collection[str] = ()
) -> DataFrame:
    """Align ``rows`` to ``schema`` by column name, filling missing ``optional_cols`` with null.

    No columns are cast or dropped: any other difference raises :class:`SchemaMismatchError`.
    """
    require_schema(rows, schema, optional_cols)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in rows.columns
    }
    return rows.withColumns(missing_cols).selectExpr(*map(quoted, schema.names))


def cast_numeric_to_double(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast numeric columns not in ``keep`` to double, replacing NaN with null so it cannot propagate through sums."""

    def cast_expr(name: str) -> str:
        return f"nanvl(CAST({quoted(name)} AS double), NULL) AS {quoted(name)}"

    numeric_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    } - set(keep)
    return rows.selectExpr(
        *(
            cast_expr(name) if name in numeric_cols else quoted(name)
            for name in rows.columns
        )
    )


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so filters do not recompute expensive ones.

    Spark pushes a filter below a projection by copying the expressions into it, but not below ``inline``.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(quoted(name) for name in rows.columns if name not in columns),
        F.inline(F.array(values)),
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Apply :func:`union_by_name`, recording each DataFrame's keyword in a leading ``label_col`` column."""
    return union_by_name(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )
