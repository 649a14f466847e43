"""The first rows of a table in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 32


def first_rows(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in an order, ``n`` being at most some hundreds.

    Every task passes on its own first ``n`` rows, a few groups of tasks choose
    among these, and only the groups' rows reach the last step, so what one
    process receives does not grow with the number of tasks.
    """
    near = Window.partitionBy("_group").orderBy(*order)
    grouped = df.select("*", F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("_group"))
    few = grouped.select("*", F.row_number().over(near).alias("_place")).where(F.col("_place") <= n)
    return few.orderBy(*order).limit(n).drop("_group", "_place")
