"""Positions and running sums over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlens.session import staged


def with_running_totals(rows: DataFrame, order: list[Column], totals: dict[str, str],
                        position: str = "position") -> DataFrame:
    """Number the rows in ``order`` from 1, and add running sums.

    ``totals`` names each new column and the whole-number column it sums. ``order`` must
    tell all rows apart. Rows are dealt into ranges of the order, and each task ranks its own
    range; the driver only adds up one row of sums for each range.
    """
    ranged = staged(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), *[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    starts, so_far = [], [0] * (1 + len(totals))
    for found in sorted(sums.collect()):  # one row for each range
        starts.append((found[0], *so_far))
        so_far = [a + b for a, b in zip(so_far, found[1:], strict=True)]
    before = rows.sparkSession.createDataFrame(starts, ", ".join(f"`{c}` long" for c in sums.columns))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, "_range").select(
        (F.col("_rows") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))).alias(position), *rows.columns,
        *[(F.col(f"_{n}") + F.sum(c).over(inside)).alias(n) for n, c in totals.items()])
