"""Raw trade lines: the parser against a plain Python parser, made-up
awkward lines, and exact round trips through text."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pandas as pd

from conftest import assert_same_rows, data_dir
from tickframe.plans import csv_jobs
from tickframe.sources import tick_lines as TL
from tickframe.sources.csv_io import export_trade_lines, read_training_csv, write_csv, write_trade_files
from tickframe.sources.tables import read_table


def split(line):
    out, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def number(s):
    try:
        return float(s)
    except ValueError:
        return None


def whole(s):
    return int(s.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0*)?", s) else None


def seconds(s):
    m = re.fullmatch(r"datetime\.time\((\d{1,2}), *(\d{1,2})(?:, *(\d{1,2}))?\)", s) or \
        re.fullmatch(r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?", s)
    if not m:
        return None
    h, mi, se = int(m[1]), int(m[2]), int(m[3] or 0)
    return h * 3600 + mi * 60 + se if h <= 23 and mi <= 59 and se <= 59 else None


def plain_parse(lines):
    """Good rows and (line, reason) for bad ones, by hand."""
    good, bad = [], []
    for fn, ln, line in lines:
        if line.strip(" \t") == "":
            continue
        f = [x.replace('"', "").strip(" \t") for x in split(line)]
        if f[0] == "SYMBOL":
            continue
        if len(f) != 9:
            bad.append((fn, ln, line, "width"))
            continue
        d = number(f[1])
        day = None if d is None or d != d else dt.date(1960, 1, 1) + dt.timedelta(days=int(d // 1))
        s = seconds(f[2])
        ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=s) if day and s is not None else None
        p, z = number(f[3]), whole(f[4])
        if f[0] == "" or day is None or ts is None or p is None or z is None:
            bad.append((fn, ln, line, "value"))
        else:
            good.append((fn, ln, f[0], day, ts, p, z, whole(f[5]), whole(f[6]), f[7], f[8]))
    return good, bad


# Made-up lines for this test: quoting, padding, both dialects and junk.
ODD_LINES = [
    "SYMBOL,DATE,TIME,PRICE,SIZE,G127,CORR,COND,EX",
    'ABCD,18749," datetime.time(9, 2, 28)",44.0263,1117,0,0,,D',
    "ABCD,18749.0,09:30,44.0263,1117.0,0.0,0.0,@,N",
    " ABCD WS , 18749.0 , 09:30:05 , 1.5 , 100.0 , 0.0 , 0.0 ,  , N ",
    "ABCD.B,18749.0,09:30:05,None,100.0,0.0,0.0,@,N",
    "ABCD,18749.0,junk,1.5,100.0,0.0,0.0,@,N",
    "ABCD,18749.0,09:30:05,1.5,100.5,0.0,0.0,@,N",
    '"A,B",18749,09:30:05,1.5,100,0,0,"x,y",N',
    'AB"C,18749,09:30:05,1.5,100,0,0,@,N',
    ",18749,09:30:05,1.5,100,0,0,@,N",
    "\t",
    "",
    "x" * 4000,
    "SYMBOL;DATE;TIME",
    "  SYMBOL ,DATE,TIME,PRICE,SIZE,G127,CORR,COND,EX",
    "ABCD,18749,09:30:05,1.5,100,0,0,@,N,EXTRA",
]


def lines_frame(spark, lines):
    rows = [("made_up.csv", i + 1, t) for i, t in enumerate(lines)]
    return rows, spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def check(spark, rows, df):
    good, bad = plain_parse(rows)
    got_good, got_bad = TL.split_good_and_bad(df)
    exp_good = pd.DataFrame(good, columns=TL.TRADE_LINE_COLUMNS)
    exp_bad = pd.DataFrame(bad, columns=["file_name", "line_no", "line", "reason"])
    assert_same_rows(got_good.toPandas(), exp_good)
    assert_same_rows(got_bad.toPandas(), exp_bad)


def test_made_up_lines(spark):
    rows, df = lines_frame(spark, ODD_LINES)
    check(spark, rows, df)
    widths = {r["line_no"]: r["field_count"] for r in TL.validate_row_width(df).collect()}
    assert widths == {13: 1, 14: 1, 16: 10, 9: 1}
    kept = {r["line_no"] for r in TL.drop_header_rows(df).collect()}
    assert 1 not in kept and 15 not in kept and 14 in kept


def test_tick_lines_table(spark):
    lines = read_table(spark, data_dir("sf0.01"), "tick_lines")
    rows = [tuple(r) for r in lines.toPandas().itertuples(index=False)]
    check(spark, rows, lines)


def test_export_reads_back_to_the_same_trades(spark):
    ticks = read_table(spark, data_dir("sf0.001"), "ticks")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    write_trade_files(export_trade_lines(ticks), out)
    stored = spark.read.text(out).selectExpr("file_name", "value AS line")
    heads = stored.where("line = 'SYMBOL,DATE,TIME,PRICE,SIZE,G127,CORR,COND,EX'")
    assert heads.count() == heads.select("file_name").distinct().count()
    parsed = TL.trades_csv_scan(stored.selectExpr("file_name", "monotonically_increasing_id() AS line_no", "line"))
    cols = ["symbol", "trade_date", "ts", "price", "size", "g127", "corr", "cond", "ex"]
    assert_same_rows(parsed.select(*cols).toPandas(), ticks.select(*cols).toPandas())


def test_training_csv_round_trip(spark):
    rows = read_table(spark, data_dir("odd"), "model_rows")
    out = os.path.join(tempfile.mkdtemp(prefix="training-"), "rows")
    write_csv(rows, out)
    back = read_training_csv(spark, out)
    assert back.dtypes == rows.dtypes
    assert_same_rows(back.toPandas(), rows.toPandas())


def test_ingest_rerun_leaves_tables_unchanged(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    lines = read_table(spark, data_dir("sf0.001"), "tick_lines")
    trades, quarantine = os.path.join(work, "t"), os.path.join(work, "q")
    csv_jobs.ingest_lines(lines, trades, quarantine)
    first = spark.read.parquet(trades).toPandas(), spark.read.parquet(quarantine).toPandas()
    csv_jobs.ingest_lines(lines, trades, quarantine)
    assert_same_rows(spark.read.parquet(trades).toPandas(), first[0])
    assert_same_rows(spark.read.parquet(quarantine).toPandas(), first[1])


def test_text_files_read_as_numbered_lines(spark, tmp_path):
    path = tmp_path / "ct_20110502_s00.csv"
    path.write_text("\n".join(ODD_LINES) + "\n")
    got = TL.read_text_lines(spark, str(path)).toPandas()
    expected = pd.DataFrame([("ct_20110502_s00.csv", i + 1, t) for i, t in enumerate(ODD_LINES)],
                            columns=["file_name", "line_no", "line"])
    assert_same_rows(got, expected)


def test_filters_read_parsed_values(spark):
    """Parsing inside a filter or generator would repeat it for every use."""
    lines = spark.createDataFrame([("a.csv", 1, "AB,18630,09:30:00,1.5,100,0,0,,T")], "file_name string, line_no long, line string")
    good = TL.good_trades(lines)
    plan = good._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("datetime" in step for step in plan)
    assert not any("datetime" in step for step in plan if "Project [" not in step)
    assert [(r.symbol, str(r.ts), r.price) for r in good.collect()] == [("AB", "2011-01-03 09:30:00", 1.5)]
