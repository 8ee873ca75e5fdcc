"""Column expressions: dates, strict text parsing, units, geometry, names and statistics."""

from pyspark.sql import Column

ColumnOrName = Column | str
