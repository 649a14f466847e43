"""Comma-separated text: generic scans and sinks, the converter's daily trade
file layout, and the labelled training file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.text import csv_quote, shortest_decimal
from tickframe.functions.time import SAS_EPOCH_DATE

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def csv_scan(spark: SparkSession, path, schema=None) -> DataFrame:
    """Read UTF-8 comma-separated text with a header line, by column name.

    Without a schema, types are inferred from the text (an extra pass over
    the input; give a schema for large inputs).  Timestamps without a zone
    are read as ``timestamp_ntz``.
    """
    reader = (spark.read.option("header", True).option("encoding", "UTF-8")
              .option("timestampNTZFormat", TIMESTAMP_TEXT).option("nanValue", "NaN").option("escape", '"'))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write delimited text with a header, NULL as an empty field, NaN as
    ``NaN``, zone-less timestamps as ``yyyy-MM-dd HH:mm:ss`` and text kept
    exactly (no white-space trimming)."""
    (df.write.mode("overwrite").option("header", True).option("sep", delimiter)
       .option("nullValue", "").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", TIMESTAMP_TEXT).option("timestampFormat", TIMESTAMP_TEXT)
       .csv(path))


TRAINING_TYPES = {
    "row_id": "bigint", "symbol": "string", "bar_ts": "timestamp_ntz", "price": "double",
    "price_lag_1": "double", "price_lag_2": "double", "price_lag_3": "double", "volume": "bigint",
    "volume_lag_1": "bigint", "volume_lag_2": "bigint", "volume_lag_3": "bigint",
    "volume10k": "double", "volume10k_lag_1": "double", "price_dir_label": "int", "volume_dir_label": "int",
}


def read_training_csv(spark: SparkSession, path) -> DataFrame:
    """Read a training file by header names with inferred types, then widen
    whole-number columns to the training table's integer widths."""
    df = csv_scan(spark, path)
    cols = []
    for name, inferred in df.dtypes:
        want = TRAINING_TYPES.get(name)
        cols.append(F.col(name).cast(want).alias(name) if want and want != inferred else F.col(name))
    return df.select(*cols)


def export_trade_lines(ticks: DataFrame) -> DataFrame:
    """Ticks as data lines of the converter's daily file layout.

    Returns ``file_name`` (``ct_YYYYMMDD.csv``), ``line`` and the sort keys
    ``symbol, ts``.  DATE is whole days since 1960-01-01, TIME is
    ``HH:MM:SS``, the price the shortest decimal that reads back to the
    same double, NULL an empty field; text with a comma, quote or line
    break is quoted.
    """
    def text(c):
        return F.coalesce(csv_quote(F.col(c)), F.lit(""))

    def num(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    fields = [
        text("symbol"),
        F.coalesce(F.datediff("trade_date", F.lit(SAS_EPOCH_DATE).cast("date")).cast("string"), F.lit("")),
        F.coalesce(F.date_format("ts", "HH:mm:ss"), F.lit("")),
        F.coalesce(shortest_decimal(F.col("price")), F.lit("")),
        num("size"), num("g127"), num("corr"), text("cond"), text("ex"),
    ]
    return ticks.select(
        F.concat(F.lit("ct_"), F.date_format("trade_date", "yyyyMMdd"), F.lit(".csv")).alias("file_name"),
        F.concat_ws(",", *fields).alias("line"), "symbol", "ts")


def write_trade_files(lines: DataFrame, path: str, header=("SYMBOL", "DATE", "TIME", "PRICE", "SIZE",
                                                              "G127", "CORR", "COND", "EX")) -> None:
    """Write each file's lines under ``file_name=<name>/``, header first and
    lines ordered by symbol then time.

    Range partitioning on (file, symbol, time) splits a large day over
    many tasks while keeping the part files of a day in order; the header
    sorts before every data line of its file.  Only the days written are
    replaced; other days already in ``path`` stay.
    """
    heads = lines.select("file_name").distinct().select(
        "file_name", F.lit(",".join(header)).alias("line"), F.lit(0).alias("_k"),
        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    body = lines.select("file_name", "line", F.lit(1).alias("_k"), "symbol", "ts")
    keys = ["file_name", "_k", "symbol", "ts"]
    ordered = heads.unionByName(body).repartitionByRange(*keys).sortWithinPartitions(*keys)
    (ordered.select("file_name", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name").text(path))


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write ``path, line_no, line`` as one folder of text for each ``path``,
    its part files in the order of the lines.  A large file is written by
    several tasks."""
    keys = ["path", "line_no"]
    (lines.repartitionByRange(*keys).sortWithinPartitions(*keys).select("path", "line")
          .write.mode("overwrite").partitionBy("path").text(path))
