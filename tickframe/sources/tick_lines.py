"""Parsing raw lines of daily comma-separated trade files.

Input is a DataFrame of ``file_name, line_no, line`` (see
:func:`read_text_lines` for getting one from files).  Two dialects occur,
one per file: the sample dialect with quoted ``datetime.time(...)`` times
and the converter dialect with ``HH:MM:SS`` times and ``None`` for missing
numbers.  Both parse with the same rules, all as built-in expressions:

* a line splits at commas outside double quotes; quotes are then removed
  and each field is trimmed of spaces and tabs;
* header lines (first field ``SYMBOL``), blank lines and lines without
  exactly nine fields give no trade;
* an empty, ``None`` or unreadable number is NULL; text keeps its case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.text import trim_blanks, whole_number
from tickframe.functions.time import parse_time_of_day, sas_date, trade_timestamp

HEADER = ["SYMBOL", "DATE", "TIME", "PRICE", "SIZE", "G127", "CORR", "COND", "EX"]
N_FIELDS = len(HEADER)

# A comma lies outside quotes when an even number of quotes precede it.
# Looking ahead, that is an even number of quotes after it when the line
# holds an even number in all, and an odd number when it holds an odd one.
_COMMA_EVEN_AHEAD = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_COMMA_ODD_AHEAD = r',(?=[^"]*+"(?:[^"]*+"[^"]*+")*+[^"]*+$)'

TRADE_LINE_COLUMNS = ["file_name", "line_no", "symbol", "trade_date", "ts", "price", "size",
                      "g127", "corr", "cond", "ex"]


def split_fields(line) -> Column:
    """Raw fields of a line, split at commas outside double quotes."""
    c = F.col(line) if isinstance(line, str) else line
    quotes = F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))
    return (F.when(quotes == 0, F.split(c, ",", -1))
             .when(quotes % 2 == 0, F.split(c, _COMMA_EVEN_AHEAD, -1))
             .otherwise(F.split(c, _COMMA_ODD_AHEAD, -1)))


def _field(arr: Column, i: int) -> Column:
    return F.try_element_at(arr, F.lit(i + 1))


def number(text: Column) -> Column:
    """A double from a decimal number, exponents allowed; anything else,
    ``NaN`` and ``Infinity`` included, gives NULL."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?$"), text.try_cast("double"))


def _clean(field: Column) -> Column:
    return trim_blanks(F.replace(field, F.lit('"'), F.lit("")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the cleaned fields (``fields``, nine at most are kept), the field
    count and the blank and header flags to each line.

    The line is split once; the parsed values are unpacked by a one-row
    generator so that later filters read them instead of being rewritten to
    split the line again.
    """
    raw = F.col("_raw")
    parsed = F.struct(
        F.array(*[_clean(_field(raw, i)) for i in range(N_FIELDS)]).alias("fields"),
        F.size(raw).alias("field_count"),
        (trim_blanks("line") == "").alias("is_blank"),
        _field(raw, 0).alias("first_raw"))
    split = lines.select("file_name", "line_no", "line", split_fields("line").alias("_raw"))
    split = split.select("file_name", "line_no", "line", parsed.alias("_parsed"))
    out = split.select("file_name", "line_no", "line", F.inline(F.array("_parsed")))
    return out.withColumn("is_header", F.coalesce(_field(F.col("fields"), 0) == "SYMBOL", F.lit(False)))


def typed_fields(fields: Column) -> list[Column]:
    """The nine typed trade columns from a nine-field array."""
    f = [_field(fields, i) for i in range(N_FIELDS)]
    trade_date = sas_date(number(f[1]))
    seconds = parse_time_of_day(f[2])
    return [
        f[0].alias("symbol"),
        trade_date.alias("trade_date"),
        trade_timestamp(trade_date, seconds).alias("ts"),
        number(f[3]).alias("price"),
        whole_number(f[4], "bigint").alias("size"),
        whole_number(f[5], "int").alias("g127"),
        whole_number(f[6], "int").alias("corr"),
        f[7].alias("cond"),
        f[8].alias("ex"),
    ]


def _with_typed_fields(classified: DataFrame, *keep: str) -> DataFrame:
    """The typed trade columns next to those kept.

    Values are parsed in a projection, where Spark evaluates repeated parts
    once, and unpacked by a one-row generator, so that later filters read them
    instead of parsing the text again.
    """
    parsed = classified.select(*keep, F.struct(*typed_fields(F.col("fields"))).alias("_typed"))
    return parsed.select(*keep, F.inline(F.array("_typed")))


def trade_candidates(classified: DataFrame) -> DataFrame:
    """Non-header, non-blank lines of exactly nine fields, typed."""
    rows = classified.where(~F.col("is_blank") & ~F.col("is_header") & (F.col("field_count") == N_FIELDS))
    return _with_typed_fields(rows, "file_name", "line_no", "line")


def trades_csv_scan(lines: DataFrame) -> DataFrame:
    """Typed trade rows, one per parsable line, NULL values kept."""
    return trade_candidates(classify_lines(lines)).select(*TRADE_LINE_COLUMNS)


def typed_trades(lines: DataFrame) -> DataFrame:
    """Only symbol, time, price and size of each parsable line."""
    return trade_candidates(classify_lines(lines)).select(
        "file_name", "line_no", "symbol", "ts", "price", "size")


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line except headers, wherever they stand in a file.  The first
    field here is taken as written (quotes kept), trimmed of blanks."""
    first = trim_blanks(F.col("first_raw"))
    return (classify_lines(lines).where(~F.coalesce(first == "SYMBOL", F.lit(False)))
            .select("file_name", "line_no", "line"))


def time_of_day_fields(lines: DataFrame) -> DataFrame:
    """Field 3 of every non-header nine-field line and its parsed seconds."""
    c = classify_lines(lines).where(~F.col("is_header") & (F.col("field_count") == N_FIELDS))
    text = _field(F.col("fields"), 2)
    return c.select("file_name", "line_no", text.alias("time_text"),
                    parse_time_of_day(text).alias("seconds"))


def validate_row_width(lines: DataFrame) -> DataFrame:
    """Every non-blank line whose field count is not nine."""
    c = classify_lines(lines)
    return (c.where(~F.col("is_blank") & (F.col("field_count") != N_FIELDS))
             .select("file_name", "line_no", F.col("field_count").cast("int"), "line"))


def _bad_reason(c: DataFrame) -> DataFrame:
    typed = _with_typed_fields(c, "file_name", "line_no", "line", "field_count")
    width_bad = F.col("field_count") != N_FIELDS
    value_bad = (F.coalesce(F.col("symbol"), F.lit("")) == "") | F.col("trade_date").isNull() | \
        F.col("ts").isNull() | F.col("price").isNull() | F.col("size").isNull()
    reason = F.when(width_bad, F.lit("width")).when(value_bad, F.lit("value"))
    return typed.withColumn("reason", reason)


def split_good_and_bad(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good trade rows, quarantined lines with their reason).

    Header and blank lines go to neither side.  A line is bad for its
    ``width`` (not nine fields) or, failing that, a ``value`` (empty symbol
    or a NULL date, time, price or size).
    """
    c = _bad_reason(classify_lines(lines).where(~F.col("is_blank") & ~F.col("is_header")))
    good = c.where(F.col("reason").isNull()).select(*TRADE_LINE_COLUMNS)
    bad = c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def quarantine_bad_tick_lines(lines: DataFrame) -> DataFrame:
    return split_good_and_bad(lines)[1]


def good_trades(lines: DataFrame) -> DataFrame:
    return split_good_and_bad(lines)[0]


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of text files as ``file_name, line_no, line``.

    Large files are read in several pieces at once.  A first pass counts the
    lines of each piece, which are few rows, and a line's number is its place
    in its piece plus the lines of all earlier pieces of the file.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    pieces = lines.groupBy("path", "piece").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("path", "piece", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(pieces, ["path", "piece"]).select(
        F.url_decode(F.replace(F.regexp_extract("path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("id") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
