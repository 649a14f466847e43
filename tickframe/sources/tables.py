"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin a table read as fewer splits than the cluster has cores.

    A table stored as one large row group is read by one task; CPU-heavy
    parsing after the read then runs serially.  Inputs of many files are
    left as they are, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
