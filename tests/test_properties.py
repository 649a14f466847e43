"""Properties: the line parser against a plain parser on generated lines,
and bars that ignore input order and partitioning."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from test_csv import plain_parse
from tickframe.operators.bars import vwap_bars
from tickframe.sources import tick_lines as TL
from tickframe.sources.tables import read_table

FIELD = st.one_of(
    st.sampled_from(["ABCD", " ZQX ", "A B", "", "None", "18749", "18749.0", "09:30:05", "09:30",
                     " datetime.time(9, 2, 28)", "datetime.time(10, 20)", "44.02", "100.0", "100.5",
                     "0", "@", "x,y", "junk", "SYMBOL", "\t"]),
    st.text(alphabet='ab,"; \t9:.', max_size=8))


def quoted(s: str) -> str:
    return f'"{s}"'


LINE = st.lists(st.tuples(FIELD, st.booleans()), min_size=1, max_size=11).map(
    lambda parts: ",".join(quoted(f) if q else f for f, q in parts))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=200, max_size=200))
def test_generated_lines_parse_like_plain_parser(spark, lines):
    # Made-up lines for this test, built from field fragments and quotes.
    rows = [("gen.csv", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = plain_parse(rows)
    got_good, got_bad = TL.split_good_and_bad(df)
    assert_same_rows(got_good.toPandas(), pd.DataFrame(good, columns=TL.TRADE_LINE_COLUMNS))
    assert_same_rows(got_bad.toPandas(), pd.DataFrame(bad, columns=["file_name", "line_no", "line", "reason"]))


def test_bars_ignore_order_and_partitioning(spark):
    ticks = read_table(spark, data_dir("sf0.001"), "ticks")
    a = vwap_bars(ticks).toPandas()
    shuffled = ticks.orderBy(F.rand(5)).repartition(13, "price")
    b = vwap_bars(shuffled).toPandas()
    key = ["symbol", "bar_ts"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    total = ticks.where(F.col("price").isNotNull() & ~F.isnan("price")).groupBy("symbol").agg(F.sum("size").alias("v"))
    sums = a.groupby("symbol")["volume"].sum()
    for r in total.collect():
        assert sums.get(r["symbol"], 0) == (r["v"] or 0)
    raw = ticks.toPandas().dropna(subset=["price", "size"])
    raw["bar_ts"] = raw["ts"].dt.floor("s")
    bounds = raw.groupby(["symbol", "bar_ts"])["price"].agg(["min", "max"]).reset_index()
    both = a.merge(bounds, on=key)
    priced = both.dropna(subset=["price"])
    assert ((priced["price"] >= priced["min"] - 1e-9) & (priced["price"] <= priced["max"] + 1e-9)).all()
