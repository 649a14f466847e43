"""Jobs over the archive listing, the manifest, the output store and the
conversion timing log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import archive as A
from tickframe.session import new_work_dir
from tickframe.sources.tables import read_table


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.list_files(read_table(spark, folder, "file_listing"))


def filter_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.filter_trade_files(read_table(spark, folder, "file_listing"))


def parse_file_path(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_file_path(read_table(spark, folder, "file_listing"))


def first_months(spark: SparkSession, folder: str, year: int = 2011, n: int = 5) -> DataFrame:
    return A.first_months(read_table(spark, folder, "file_listing"), year, n)


def write_manifest(files: DataFrame, path: str) -> None:
    """Save paths as plain text, one per line, sorted.  A manifest lists
    trading days, a few hundred lines a year, so it is written as one file."""
    files.select("path").distinct().repartition(1).sortWithinPartitions("path").write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Manifest text as ``path, occurrences`` (trimmed, blank lines dropped)."""
    return A.manifest_paths(spark.read.text(path).select(F.col("value").alias("line")))


def index_archive(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """List the data files of an archive folder and write the manifest of its
    trade files.  Paths are those below the folder that holds ``root``."""
    above = root.rstrip("/").rsplit("/", 1)[0]
    files = A.list_archive(spark, root).select(F.substring("path", len(above) + 1, 1 << 30).alias("path"), "length").persist()
    index = files.withColumn("trade_file", A.is_trade_file(A.file_name("path")))
    write_manifest(index.where("trade_file"), manifest_path)
    return index


def build_trade_manifest(spark: SparkSession, folder: str, year: int = 2011, n: int = 5) -> DataFrame:
    """Write the manifest of the first ``n`` months of ``year`` and return
    its lines as read back."""
    path = os.path.join(new_work_dir(spark, "manifest"), "manifest")
    write_manifest(A.first_months(read_table(spark, folder, "file_listing"), year, n), path)
    return read_manifest(spark, path).select("path")


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return A.manifest_paths(read_table(spark, folder, "manifest_lines"))


def first_files(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    return A.first_files(read_table(spark, folder, "manifest_lines"), n)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.pending_files(read_table(spark, folder, "manifest_lines"), read_table(spark, folder, "store_objects"))


def stale_claim_markers(spark: SparkSession, folder: str) -> DataFrame:
    return A.stale_claim_markers(read_table(spark, folder, "store_objects"))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.ingest_report(read_table(spark, folder, "convert_log"))


def conversion_time_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return A.conversion_time_by_host(read_table(spark, folder, "convert_log"))


def archive_conversion_status(spark: SparkSession, folder: str) -> DataFrame:
    """How far conversion has come in each archive month."""
    return A.conversion_status(*(read_table(spark, folder, t) for t in ("file_listing", "manifest_lines", "store_objects")))
