"""The file archive, the manifest of files to convert, the conversion output
store and the conversion timing log.

Archive paths look like ``/arch/taq.2011/taq1105/sasdata/ct_20110502.sas7bdat``.
All functions are column expressions or small joins over listings; file
contents are never read here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.text import trim_line_ends
from tickframe.sources.files import folder_entries

OUTPUT_SUFFIX = ".csv"
CLAIM_SUFFIX = ".csv.sascontmp"


def file_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_trade_file(name: Column) -> Column:
    """Daily trade files: names starting 'ct' with 'bdat' at characters 17-20."""
    return name.startswith("ct") & (F.length(name) >= 20) & (F.substring(name, 17, 4) == "bdat")


def file_stem(name: Column) -> Column:
    """The first 11 characters of a file name, e.g. ``ct_20110502``."""
    return F.substring(name, 1, 11)


def valid_yyyymmdd(text: Column) -> Column:
    """A date from eight digits ``YYYYMMDD``, NULL when not a calendar date."""
    y = F.substring(text, 1, 4).try_cast("int")
    m = F.substring(text, 5, 2).try_cast("int")
    d = F.substring(text, 7, 2).try_cast("int")
    month_ok = text.rlike(r"^\d{8}$") & (m >= 1) & (m <= 12) & (y >= 1)
    return F.when(month_ok, F.when((d >= 1) & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))),
                                   F.make_date(y, m, d)))


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every file at ``<root>/YEAR_DIR/MONTH_DIR/sasdata/FILE_NAME`` as ``path,
    modification_time, length``, found level by level.  No file is opened."""
    level = spark.createDataFrame([(root,)], "path string")
    for name in (None, None, "sasdata"):
        folders = folder_entries(level).where("is_folder")
        level = folders.where(F.col("name") == name) if name else folders
    return folder_entries(level).where("not is_folder").select("path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"), "length")


def list_files(listing: DataFrame, root: str = "/arch") -> DataFrame:
    """Entries exactly ``<root>/YEAR_DIR/MONTH_DIR/sasdata/FILE_NAME``."""
    pattern = "^" + root.rstrip("/").replace(".", r"\.") + r"/([^/]+)/([^/]+)/sasdata/([^/]+)$"
    return (listing.where(F.col("path").rlike(pattern))
                   .select("path", F.regexp_extract("path", pattern, 1).alias("year_dir"),
                           F.regexp_extract("path", pattern, 2).alias("month_dir"),
                           F.regexp_extract("path", pattern, 3).alias("file_name"),
                           "length", "modification_time"))


def filter_trade_files(listing: DataFrame) -> DataFrame:
    named = listing.select("path", file_name("path").alias("file_name"))
    return named.where(is_trade_file(F.col("file_name")))


def parse_file_path(listing: DataFrame) -> DataFrame:
    """Name, stem, output name, trade date and archive year of each path."""
    name = file_name("path")
    year_dir = F.try_element_at(F.split("path", "/"), F.lit(3))
    year_text = F.regexp_extract(year_dir, r"^taq\.(\d{4})", 1)
    return listing.select(
        "path", name.alias("file_name"), file_stem(name).alias("file_stem"),
        F.concat(file_stem(name), F.lit(OUTPUT_SUFFIX)).alias("output_name"),
        valid_yyyymmdd(F.substring(name, 4, 8)).alias("trade_date"),
        F.when(year_text != "", year_text.cast("int")).alias("year"))


def first_months(listing: DataFrame, year: int = 2011, n: int = 5, root: str = "/arch") -> DataFrame:
    """Trade files in the first ``n`` month directories of a year.

    The month directories are a distinct list of at most a dozen names a
    year; the top ``n`` of them (a bounded set) is broadcast to a semi join.
    """
    files = list_files(listing, root).where(F.col("year_dir") == f"taq.{year}")
    months = files.select("month_dir").distinct().orderBy("month_dir").limit(n)
    return (files.join(F.broadcast(months), "month_dir", "left_semi")
                 .where(is_trade_file(F.col("file_name")))
                 .select("path", "month_dir", "file_name"))


def manifest_paths(lines: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank manifest lines with their occurrences."""
    trimmed = lines.select(trim_line_ends("line").alias("path")).where(F.col("path") != "")
    return trimmed.groupBy("path").agg(F.count(F.lit(1)).alias("occurrences"))


def first_files(lines: DataFrame, n: int = 10000) -> DataFrame:
    top = manifest_paths(lines).select("path").orderBy("path").limit(n)
    return top.select("path", F.row_number().over(Window.orderBy("path")).cast("int").alias("rank"),
                      file_name("path").alias("local_name"))


def committed_outputs(store: DataFrame) -> DataFrame:
    """Output names with a non-empty object in the store."""
    return store.where(F.col("name").endswith(OUTPUT_SUFFIX) & (F.col("length") > 0)).select(
        F.col("name").alias("output_name")).distinct()


def pending_files(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Manifest paths without a committed output; ``claimed`` when a claim
    marker exists.  Both are joins against the store listing."""
    paths = manifest_paths(lines).select(
        "path", file_stem(file_name("path")).alias("file_stem"))
    paths = paths.withColumn("output_name", F.concat("file_stem", F.lit(OUTPUT_SUFFIX)))
    pending = paths.join(committed_outputs(store), "output_name", "left_anti")
    markers = store.where(F.col("name").endswith(CLAIM_SUFFIX)).select(
        F.col("name").alias("marker")).distinct()
    return (pending.join(markers, F.concat(pending.output_name, F.lit(".sascontmp")) == markers.marker, "left")
                   .select("path", "file_stem", F.col("marker").isNotNull().alias("claimed")))


def conversion_status(listing: DataFrame, lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per month of trade date: trade files found, indexed in the manifest and
    converted, their bytes and the bytes not converted yet."""
    names = file_name("path")
    files = listing.where(is_trade_file(names)).select(
        "path", "length", F.trunc(valid_yyyymmdd(F.substring(names, 4, 8)), "month").alias("month"),
        F.concat(file_stem(names), F.lit(OUTPUT_SUFFIX)).alias("output_name"))
    indexed = manifest_paths(lines).select("path", F.lit(1).alias("indexed"))
    converted = committed_outputs(store).withColumn("converted", F.lit(1))
    files = files.join(indexed, "path", "left").join(converted, "output_name", "left")
    left = F.when(F.col("converted").isNull(), F.col("length")).otherwise(0)
    return files.groupBy("month").agg(
        F.count("*").alias("files"), F.count("indexed").alias("indexed_files"), F.count("converted").alias("converted_files"),
        F.sum("length").alias("bytes"), F.sum(left).alias("bytes_left"))


def stale_claim_markers(store: DataFrame) -> DataFrame:
    """Claim markers whose output is missing or empty."""
    markers = store.where(F.col("name").endswith(CLAIM_SUFFIX)).select(
        F.col("name").alias("marker_name"),
        F.expr("left(name, length(name) - length('.sascontmp'))").alias("output_name"),
        "last_modified")
    outputs = store.select(F.col("name").alias("output_name"), F.col("length").alias("out_length"))
    joined = markers.join(outputs, "output_name", "left")
    return (joined.where(F.col("out_length").isNull() | (F.col("out_length") == 0))
                  .select("marker_name", "output_name", F.col("out_length").isNotNull().alias("output_present"),
                          "last_modified"))


def _split_label(log: DataFrame) -> DataFrame:
    pos = F.instr("label", ": ")
    source = F.when(pos > 0, F.expr("substr(label, 1, instr(label, ': ') - 1)"))
    name = F.when(pos > 0, F.trim(F.expr("substr(label, instr(label, ': ') + 2)")))
    return log.select("*", source.alias("source"), name.alias("name"))


def ingest_report(log: DataFrame) -> DataFrame:
    """Per output file and overall: attempts, busy time, first start, last
    end and span, from the conversion timing log."""
    files = _split_label(log).where(F.col("name").isNotNull() & (F.col("name") != "overall"))
    agg = files.rollup("name").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("timedif").alias("busy_seconds"),
        F.min("timestart").alias("first_start"), F.max("timeend").alias("last_end"),
        F.grouping("name").alias("_total"))
    return agg.select(F.when(F.col("_total") == 0, F.col("name")).alias("file_name"), "attempts",
                      "busy_seconds", "first_start", "last_end",
                      (F.col("last_end") - F.col("first_start")).alias("span_seconds"))


def conversion_time_by_host(log: DataFrame) -> DataFrame:
    """Files handled, busy time, runs and run time per host and storage."""
    parts = _split_label(log).where(F.col("source").isNotNull())
    host = F.regexp_extract("source", r"^(.*)-[^-]*$", 1)
    storage = F.regexp_extract("source", r"-([^-]*)$", 1)
    is_run = F.col("name") == "overall"
    return (parts.groupBy(host.alias("host"), storage.alias("storage")).agg(
        F.count(F.when(~is_run, 1)).alias("file_rows"),
        F.coalesce(F.sum(F.when(~is_run, F.col("timedif"))), F.lit(0.0)).alias("busy_seconds"),
        F.count(F.when(is_run, 1)).alias("runs"),
        F.coalesce(F.sum(F.when(is_run, F.col("timedif"))), F.lit(0.0)).alias("run_seconds")))


# Oracle statements for tests, over tables registered under their names.
_NAME_SQL = "regexp_extract(path, '[^/]*$')"

LIST_FILES_SQL = r"""
SELECT path,
       regexp_extract(path, '^/arch/([^/]+)/([^/]+)/sasdata/([^/]+)$', 1) AS year_dir,
       regexp_extract(path, '^/arch/([^/]+)/([^/]+)/sasdata/([^/]+)$', 2) AS month_dir,
       regexp_extract(path, '^/arch/([^/]+)/([^/]+)/sasdata/([^/]+)$', 3) AS file_name,
       length, modification_time
FROM file_listing WHERE regexp_matches(path, '^/arch/([^/]+)/([^/]+)/sasdata/([^/]+)$')
"""

FILTER_TRADE_FILES_SQL = f"""
SELECT path, {_NAME_SQL} AS file_name FROM file_listing
WHERE starts_with({_NAME_SQL}, 'ct') AND length({_NAME_SQL}) >= 20 AND substr({_NAME_SQL}, 17, 4) = 'bdat'
"""

PARSE_FILE_PATH_SQL = f"""
SELECT path, {_NAME_SQL} AS file_name, substr({_NAME_SQL}, 1, 11) AS file_stem,
       substr({_NAME_SQL}, 1, 11) || '.csv' AS output_name,
       CASE WHEN regexp_matches(substr({_NAME_SQL}, 4, 8), '^[0-9]{{8}}$')
            THEN CAST(try_strptime(substr({_NAME_SQL}, 4, 8), '%Y%m%d') AS DATE) END AS trade_date,
       CAST(nullif(regexp_extract(split_part(path, '/', 3), '^taq[.]([0-9]{{4}})', 1), '') AS INTEGER) AS year
FROM file_listing
"""

FIRST_MONTHS_SQL = r"""
WITH f AS (
  SELECT path,
         regexp_extract(path, '^/arch/taq[.]2011/([^/]+)/sasdata/([^/]+)$', 1) AS month_dir,
         regexp_extract(path, '^/arch/taq[.]2011/([^/]+)/sasdata/([^/]+)$', 2) AS file_name
  FROM file_listing WHERE regexp_matches(path, '^/arch/taq[.]2011/([^/]+)/sasdata/([^/]+)$')),
m AS (SELECT DISTINCT month_dir FROM f ORDER BY month_dir LIMIT 5)
SELECT path, month_dir, file_name FROM f
WHERE month_dir IN (SELECT month_dir FROM m)
  AND starts_with(file_name, 'ct') AND length(file_name) >= 20 AND substr(file_name, 17, 4) = 'bdat'
"""

BUILD_TRADE_MANIFEST_SQL = f"SELECT DISTINCT path FROM ({FIRST_MONTHS_SQL}) t"

_TRIMMED_SQL = r"regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"

MANIFEST_SCAN_SQL = f"""
SELECT path, count(*) AS occurrences
FROM (SELECT {_TRIMMED_SQL} AS path FROM manifest_lines) t
WHERE path <> '' GROUP BY path
"""

FIRST_FILES_SQL = f"""
SELECT path, CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS rank, {_NAME_SQL} AS local_name
FROM (SELECT DISTINCT {_TRIMMED_SQL} AS path FROM manifest_lines) t
WHERE path <> '' QUALIFY rank <= 10000
"""

PENDING_FILES_SQL = f"""
WITH p AS (SELECT DISTINCT {_TRIMMED_SQL} AS path FROM manifest_lines),
q AS (SELECT path, substr({_NAME_SQL}, 1, 11) AS file_stem FROM p WHERE path <> '')
SELECT path, file_stem,
       EXISTS (SELECT 1 FROM store_objects s WHERE s.name = q.file_stem || '.csv.sascontmp') AS claimed
FROM q
WHERE NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.name = q.file_stem || '.csv' AND s.length > 0)
"""

STALE_CLAIM_MARKERS_SQL = """
SELECT m.name AS marker_name, left(m.name, length(m.name) - 10) AS output_name,
       o.name IS NOT NULL AS output_present, m.last_modified
FROM store_objects m LEFT JOIN store_objects o ON o.name = left(m.name, length(m.name) - 10)
WHERE ends_with(m.name, '.csv.sascontmp') AND (o.name IS NULL OR o.length = 0)
"""

_LABEL_SQL = """
SELECT *, CASE WHEN instr(label, ': ') > 0 THEN substr(label, 1, instr(label, ': ') - 1) END AS source,
          CASE WHEN instr(label, ': ') > 0 THEN trim(substr(label, instr(label, ': ') + 2)) END AS name
FROM convert_log
"""

INGEST_REPORT_SQL = f"""
SELECT CASE WHEN grouping(name) = 0 THEN name END AS file_name, count(*) AS attempts,
       sum(timedif) AS busy_seconds, min(timestart) AS first_start, max(timeend) AS last_end,
       max(timeend) - min(timestart) AS span_seconds
FROM ({_LABEL_SQL}) l WHERE name IS NOT NULL AND name <> 'overall'
GROUP BY ROLLUP (name)
"""

CONVERSION_TIME_BY_HOST_SQL = f"""
SELECT regexp_extract(source, '^(.*)-[^-]*$', 1) AS host, regexp_extract(source, '-([^-]*)$', 1) AS storage,
       count(*) FILTER (WHERE name <> 'overall') AS file_rows,
       coalesce(sum(timedif) FILTER (WHERE name <> 'overall'), 0.0) AS busy_seconds,
       count(*) FILTER (WHERE name = 'overall') AS runs,
       coalesce(sum(timedif) FILTER (WHERE name = 'overall'), 0.0) AS run_seconds
FROM ({_LABEL_SQL}) l WHERE source IS NOT NULL
GROUP BY 1, 2
"""
