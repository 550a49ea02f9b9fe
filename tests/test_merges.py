"""Keyed merges on the hand-sized rows: target and batch of (series, start hour, close)."""

import datetime as dt

from pyspark.sql import functions as F

from candela.operators import merge as mg

SCHEMA = "asset_pair string, time_period_start timestamp, price_close double"


def rows(spark, items):
    return spark.createDataFrame(
        [(s, None if h is None else dt.datetime(2024, 1, 1, h), float(c)) for s, h, c in items], SCHEMA
    )


TARGET = [("A", 8, 1), ("A", 9, 2), ("B", 9, 3), ("A", None, 4)]
BATCH = [("A", 9, 20), ("A", 10, 30), ("A", 10, 31), ("A", None, 40)]


def as_set(df):
    out = [(r.asset_pair, None if r.time_period_start is None else r.time_period_start.hour, r.price_close) for r in df.collect()]
    return sorted(out, key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2]))


def test_insert_only(spark):
    out = as_set(mg.insert_only(rows(spark, TARGET), rows(spark, BATCH)))
    assert len(out) == 7 and ("A", 9, 2.0) in out and ("A", 9, 20.0) not in out


def test_delete_overlap_and_replace(spark):
    t, b = rows(spark, TARGET), rows(spark, BATCH)
    assert len(as_set(mg.delete_overlap(t, b))) == 3
    rep = as_set(mg.replace_by_key(t, b))
    assert len(rep) == 7 and ("A", 9, 2.0) not in rep and ("A", 9, 20.0) in rep
    by_start = as_set(mg.replace_by_key(t, b, key=["time_period_start"]))
    assert len(by_start) == 6 and ("B", 9, 3.0) not in by_start


def test_replace_is_idempotent(spark):
    t, b = rows(spark, TARGET), rows(spark, BATCH)
    once = mg.replace_by_key(t, b)
    twice = mg.replace_by_key(once, b)
    keyed = lambda s: [r for r in s if r[1] is not None]
    assert keyed(as_set(once)) == keyed(as_set(twice))


def test_purge_recent(spark):
    out = as_set(mg.purge_recent(rows(spark, TARGET), "2024-01-01 11:00:00", 2))
    assert out == [("A", None, 4.0), ("A", 8, 1.0)]


def test_empty_batch_changes_nothing(spark):
    t = rows(spark, TARGET)
    empty = rows(spark, [])
    assert as_set(mg.insert_only(t, empty)) == as_set(t)
    assert as_set(mg.replace_by_key(t, empty)) == as_set(t)


def _deliveries(spark, items):
    return spark.createDataFrame(
        [(s, None if h is None else dt.datetime(2024, 1, 1, h), float(c), dt.datetime(2024, 1, 2, f)) for s, h, c, f in items],
        SCHEMA + ", fetched_at timestamp",
    )


def _one_by_one(spark, deliveries, step):
    state = rows(spark, [])
    for f in sorted({r.fetched_at for r in deliveries.select("fetched_at").collect()}):
        batch = deliveries.filter(deliveries.fetched_at == f)
        state = step(state, batch)
    return state


ITEMS = [("A", 1, 1, 1), ("A", 1, 1, 1), ("A", 2, 2, 1), ("A", 1, 5, 2), ("A", 3, 6, 2), ("A", None, 7, 2),
         ("B", 1, 8, 3), ("A", 2, 9, 4), ("A", 2, 10, 4), ("A", None, 11, 4)]


def test_many_deliveries_insert_only_equal_one_by_one(spark):
    d = _deliveries(spark, ITEMS)
    fast = mg.apply_insert_only(rows(spark, []), d).select("asset_pair", "time_period_start", "price_close")
    slow = _one_by_one(spark, d, lambda s, b: mg.insert_only(s, b.drop("fetched_at"), ["time_period_start", "asset_pair"]))
    assert as_set(fast) == as_set(slow)


def test_many_deliveries_replace_equal_one_by_one(spark):
    d = _deliveries(spark, ITEMS)
    fast = mg.apply_replace_by_key(rows(spark, []), d).select("asset_pair", "time_period_start", "price_close")
    slow = _one_by_one(spark, d, lambda s, b: mg.replace_by_key(s, b.drop("fetched_at")))
    assert as_set(fast) == as_set(slow)


def test_runs_with_purge_equal_one_by_one(spark):
    items = [("A", 1, 1, 1), ("A", 2, 2, 1), ("A", 3, 3, 1), ("B", 3, 4, 2), ("A", 2, 5, 4), ("A", None, 6, 4),
             ("A", 9, 7, 5), ("A", 5, 8, 6)]
    d = _deliveries(spark, items).withColumn("time_period_start", F.col("time_period_start") + F.expr("INTERVAL 1 DAY"))
    fast = mg.apply_runs_with_purge(rows(spark, []), d, hours=2)
    state = rows(spark, [])
    runs = sorted({(r.asset_pair, r.fetched_at) for r in d.select("asset_pair", "fetched_at").collect()}, key=lambda x: x[1])
    for series, f in runs:
        batch = d.filter((d.asset_pair == series) & (d.fetched_at == f)).drop("fetched_at")
        others = state.filter(state.asset_pair != series)
        mine = mg.purge_recent(state.filter(state.asset_pair == series), f, 2)
        state = mg.replace_by_key(others.unionByName(mine), batch, ["asset_pair", "time_period_start"])
    assert as_set(fast) == as_set(state)
