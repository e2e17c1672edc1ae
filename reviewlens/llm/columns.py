"""Carrying a table's other columns past an operator, whatever their names are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carry(table: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one struct, ``carried``."""
    others = [table[name] for name in table.columns if name not in used]
    return table.select(*used, F.struct(*others, F.lit(None).cast("boolean").alias("_")).alias("carried"))


def restore(carried: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``carry``: the table's own ``columns`` again, in their order."""
    outside = set(carried.columns)
    return carried.select(*(F.col(name) if name in outside and name != "carried"
                            else F.col("carried").getField(name).alias(name) for name in columns))
