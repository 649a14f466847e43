"""Writing tables: whole overwrites, per-partition replacement and appends.

Partition replacement uses Spark's dynamic partition overwrite, so only the
partitions present in the written DataFrame are replaced and a repeated
write of the same rows leaves the table unchanged.  Writes go through
Spark's commit protocol: a table read after the write sees all or nothing
of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    if partition_by:
        df = cluster_for_partitions(df, *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by, only=None) -> None:
    """Overwrite only the partitions that ``df`` holds rows for.

    Where all rows have one partition value, a caller gives it as ``only``.  If
    that partition is new, tasks write its rows where they are, as for a table
    without partitions; clustering would shuffle and sort them by a constant."""
    if only is not None:
        folder = f"{path}/{partition_by[0]}={only}"
        if not table_exists(df.sparkSession, folder):
            return write_table(df.drop(*partition_by), folder)
    (cluster_for_partitions(df, *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def cluster_for_partitions(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Cluster rows by the table's partition columns before a partitioned
    write.  The rebalance hint lets adaptive execution size the shuffle: a
    date becomes a few files of the advisory size instead of one small file
    from every task, and a date too big for one task is split."""
    return df.hint("rebalance", *partition_cols)


def read_back(spark: SparkSession, path: str, columns=None, fmt: str = "parquet", schema=None) -> DataFrame:
    """A written table.  A partitioned table that got no rows has no files to
    tell its columns, nor has one that was never written; with its ``schema``
    given, either reads as empty."""
    if schema is None:
        df = spark.read.format(fmt).load(path)
    elif table_exists(spark, path):
        df = spark.read.format(fmt).schema(schema).load(path)
    else:
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any storage names a file and not a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds data; an empty write leaves only a marker."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(folder))
