"""Streams over small landed files equal the batch jobs, also across a stop and restart."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from candela.operators import bars as bar_ops
from candela.operators import merge as mg
from candela.operators.staging import normalize_period_start
from candela.schema import FEED_SCHEMA, PAYLOAD_SCHEMA, TRADE_SCHEMA
from candela.streaming import ingest, landing, trade_bars
from tests.compare import diff


def _land(df, folder, name, when):
    path = os.path.join(folder, name)
    df.coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".dir", part), path + ".parquet")
    os.utime(path + ".parquet", (when, when))


def feed_rows(spark):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for f in range(4):
        fetched = t + dt.timedelta(days=2, hours=f)
        for h in range(3):
            start = t + dt.timedelta(hours=f + h)
            rows.append((start, start + dt.timedelta(hours=1), None, None, 1.0, 2.0, 0.5, float(f * 10 + h), 1.0, 1, "A", fetched))
        rows.append((None, None, None, None, None, None, None, 9.0, None, None, "A", fetched))
    rows.append(rows[0])
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_upsert_and_insert_streams_restart(spark):
    feed = feed_rows(spark)
    src, out_u, out_i = (tempfile.mkdtemp(prefix=p) for p in ("src-", "up-", "ins-"))
    ck_u, ck_i = tempfile.mkdtemp(prefix="cku-") + "/c", tempfile.mkdtemp(prefix="cki-") + "/c"
    stamps = sorted({r.fetched_at for r in feed.select("fetched_at").collect()})
    base = time.time() - 1000
    for i, f in enumerate(stamps):
        _land(feed.filter(F.col("fetched_at") == f), src, f"d{i}", base + i)
        if i in (1, 3):
            ingest.upsert_stream(spark, src, out_u, ck_u)
            ingest.insert_only_stream(spark, src, out_i, ck_i)
    empty = spark.createDataFrame([], FEED_SCHEMA).drop("fetched_at")
    want_u = mg.apply_replace_by_key(empty, feed).toPandas()
    assert diff(ingest.read_upsert_table(spark, out_u).toPandas(), want_u) is None
    want_i = mg.apply_insert_only(empty, normalize_period_start(feed)).toPandas()
    assert diff(ingest.read_insert_only_table(spark, out_i).toPandas(), want_i) is None


def test_trade_bar_stream_revises_late_trades(spark):
    t = dt.datetime(2024, 1, 1, 10)
    rows = [
        (1, "A", "x1", t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=1), 10.0, 1.0, "BUY"),
        (2, "A", "x2", t + dt.timedelta(minutes=2), t + dt.timedelta(minutes=2), 12.0, None, "SELL"),
        (3, "A", "x3", t + dt.timedelta(minutes=1), t + dt.timedelta(days=1), 9.0, 2.0, None),
        (1, "A", "x1", t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=1), 10.0, 1.0, "BUY"),
        (4, "A", "x4", t + dt.timedelta(minutes=3), t + dt.timedelta(days=2), 0.0, 5.0, None),
        (5, "B", "x5", t + dt.timedelta(hours=1), t + dt.timedelta(days=2), 3.0, 1.0, None),
    ]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    src, out = tempfile.mkdtemp(prefix="tsrc-"), tempfile.mkdtemp(prefix="tout-")
    ck = tempfile.mkdtemp(prefix="tck-") + "/c"
    base = time.time() - 1000
    _land(trades.filter("received_at < '2024-01-01 12:00:00'"), src, "a", base)
    trade_bars.trade_bar_stream(spark, src, out, ck)
    _land(trades.filter("received_at >= '2024-01-01 12:00:00'"), src, "b", base + 1)
    trade_bars.trade_bar_stream(spark, src, out, ck)
    got = trade_bars.read_trade_bars(spark, out).toPandas()
    want = bar_ops.build_bars(trades, "hour").toPandas()
    assert diff(got, want) is None
    a = got[got.asset_pair == "A"].iloc[0]
    assert a.price_open == 10.0 and a.trades_count == 3 and a.volume_traded == 3.0


def test_daily_stream_reads_only_the_months_of_a_batch(spark, tmp_path):
    """Bars made up for the test: three months, then a delivery for one of them."""
    bar = lambda month, close: (dt.datetime(2024, month, 1), None, None, None, None, None, None, close, None, None, "A", dt.datetime(2024, 4, 1))
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    spark.createDataFrame([bar(1, 1.0), bar(2, 2.0), bar(3, 3.0)], FEED_SCHEMA).coalesce(1).write.parquet(source)
    ingest.insert_only_stream(spark, source, table, str(tmp_path / "checkpoint"))
    late = spark.createDataFrame([bar(2, 9.0)], FEED_SCHEMA).withColumn(ingest.MONTH, F.expr(ingest.BAR_MONTH))
    stored = ingest.stored_months(spark, table, late, 1)
    assert [r.price_close for r in stored.collect()] == [2.0]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bar_month" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_waiting_files_are_landed_in_one_batch(spark, tmp_path):
    """Responses made up for the test, one to a file."""
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    body = '[{"time_period_start": "2024-01-01T00:00:00Z", "price_close": 1.5}]'
    rows = [(i, "latest", "1HRS", "A", dt.datetime(2024, 1, 1, i), "", 200 if i else 500, "json", body) for i in range(6)]
    spark.createDataFrame(rows, PAYLOAD_SCHEMA).repartition(6, "payload_id").write.option("maxRecordsPerFile", 1).parquet(source)
    landing.payload_stream(spark, source, root, checkpoint)
    assert sorted(r.payload_id for r in landing.read_landed(spark, root).collect()) == [1, 2, 3, 4, 5]
    assert [(r.payload_id, r.reason, r.batch) for r in landing.read_quarantine(spark, root).collect()] == [(0, "http_status", 0)]
    assert os.listdir(f"{root}/bars") == ["batch=0"]


def test_trade_stream_opens_only_the_days_of_a_batch(spark, tmp_path):
    """Trades made up for the test: three days, then a copy and a late trade of the second day."""
    trade = lambda i, day, price: (i, "A", f"x{i}", dt.datetime(2024, 1, day, 10, i), dt.datetime(2024, 1, 9), price, 1.0, "BUY")
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    first = spark.createDataFrame([trade(i, 1 + i % 3, 10.0 + i) for i in range(30)], TRADE_SCHEMA)
    later = spark.createDataFrame([trade(1, 2, 11.0), trade(40, 2, 99.0)], TRADE_SCHEMA)
    first.write.parquet(source)
    trade_bars.trade_bar_stream(spark, source, root, checkpoint)
    days = [d for d in os.listdir(f"{root}/trades/batch=0") if d.startswith("day=")]
    assert [len([f for f in os.listdir(f"{root}/trades/batch=0/{d}") if f.endswith(".parquet")]) for d in days] == [1, 1, 1]
    stored = trade_bars.stored_ids(spark, f"{root}/trades", later.withColumn("day", F.to_date("ts")), 1)
    assert sorted(r.trade_id for r in stored.collect()) == list(range(1, 30, 3))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    later.write.mode("append").parquet(source)
    trade_bars.trade_bar_stream(spark, source, root, checkpoint)
    want = bar_ops.build_bars(first.unionByName(later), "hour").toPandas()
    assert diff(trade_bars.read_trade_bars(spark, root).toPandas(), want) is None
