"""Clean a document corpus for training: five stages over the table ``documents``.

Every stage takes what the one before kept, and all but the last return the
columns of ``documents``.  ``run`` writes each stage's result to the shared
checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, decontaminate, line_dedup, quality, simhash_dedup
from tickframe.session import new_work_dir
from tickframe.sources.tables import read_table

MIN_QUALITY = 0.5


def _by_id(found: DataFrame, *values: str) -> DataFrame:
    """Per-document results under names that no column of ``documents`` has."""
    return found.select(F.col("doc_id").alias("_found_id"), *(F.col(v).alias(f"_found_{v}") for v in values))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, blank ones included."""
    scored = quality.with_quality(docs, "_quality")
    return scored.where(F.col("_quality") >= MIN_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents left without a line."""
    done = line_dedup.dedup_lines(docs)
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    done = done.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return done.where("n_removed = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows count once."""
    groups = simhash_dedup.simhash_groups(docs, shingle=3, distance=2)
    copies = _by_id(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.dropDuplicates(["doc_id", "text"]).join(copies, F.col("doc_id") == F.col("_found_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that carry an item of the benchmark table."""
    found = decontaminate.find_contaminated(docs, read_table(spark, folder, "benchmark"))
    return docs.join(_by_id(found.select("doc_id").distinct()), F.col("doc_id") == F.col("_found_id"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
