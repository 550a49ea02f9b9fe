"""Correlations between series, hours filled from trades, tables read by name, and the whole daily run."""

import datetime as dt
import itertools
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.catalog import indicators, quality, tables
from candela.operators.bars import fill_missing_hours
from candela.operators.correlation import return_correlation
from candela.plans.daily import land_history, run_from_responses
from candela.schema import BAR_SCHEMA, TRADE_SCHEMA
from candela.sources.storage import VersionedTable, list_children, name_table
from candela.sources.tables import load


@pytest.mark.parametrize("block_size", [500, 3])
def test_correlation_in_blocks_equals_pair_by_pair(spark, block_size):
    pick = np.random.default_rng(1)
    changes = {f"S{i}": {d: (2.5 if i == 4 else float(v)) for d, v in enumerate(pick.normal(size=30)) if pick.random() < 0.7} for i in range(9)}
    changes["late"] = {99: 1.0, 100: 2.0}
    changes["wild"] = {d: 1e9 if d == 3 else 1e-3 * d for d in range(12)}
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    rows = [(s, day(d), v) for s, own in changes.items() for d, v in own.items()] + [("S1", None, 1.0), ("S1", day(200), None)]
    got = {(r.asset_a, r.asset_b): (r.n_days, r.correlation) for r in return_correlation(spark.createDataFrame(rows, "asset_pair string, date date, change_pct double"), block_size).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(changes), 2):
        both = sorted(changes[a].keys() & changes[b].keys())
        if len(both) > 1:
            x, y = ([changes[s][d] for d in both] for s in (a, b))
            expected[a, b] = (len(both), np.corrcoef(x, y)[0, 1] if "S4" not in (a, b) else None)
    assert got.keys() == expected.keys()
    for pair, (n, r) in expected.items():
        assert got[pair][0] == n and (got[pair][1] is None if r is None else got[pair][1] == pytest.approx(r, abs=1e-7)), pair


def test_missing_hours_come_from_trades(spark):
    hour = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    bar = lambda h: (hour(h), hour(h + 1), None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "A")
    trade = lambda i, pair, ts, price: (i, pair, "x", ts, ts, price, 2.0, None)
    trades = [trade(1, "A", hour(2, 5), 7.0), trade(1, "A", hour(2, 5), 7.0), trade(2, "A", hour(2, 1), 5.0), trade(3, "A", hour(1, 1), 9.0), trade(4, "A", hour(3), 0.0), trade(5, "A", hour(8), 3.0), trade(6, "B", hour(2), 3.0)]
    got = fill_missing_hours(spark.createDataFrame([bar(1), bar(5)], BAR_SCHEMA), spark.createDataFrame(trades, TRADE_SCHEMA))
    assert sorted((r.time_period_start, r.price_open, r.price_close, r.trades_count, r.bar_source) for r in got.collect()) == [
        (hour(1), 1.0, 1.0, 1, "feed"), (hour(2), 5.0, 7.0, 2, "trades"), (hour(5), 1.0, 1.0, 1, "feed")
    ]


def test_a_name_follows_its_table(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="it's-"))
    for n in (3, 5):
        name_table(spark, "followed", table.version_path(table.replace(spark.range(n))))
        assert spark.table("followed").count() == n
    spark.range(1).createOrReplaceTempView("taken")
    with pytest.raises(ValueError):
        name_table(spark, "taken", table.version_path(1))


def test_tables_by_name_hold_the_newest_state(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = {r.table_name: r for r in tables.tables_by_name(spark, root).collect()}
    assert len(got) == 8
    assert got["moving_avg"].n_rows == spark.table("rsi").count() == indicators.moving_avg(spark, root).count()
    assert got["real_time_data"].last_day == load(spark, root, "hourly_bar_feed").agg(F.to_date(F.max("time_period_start"))).first()[0]


def test_daily_run(spark, data_root):
    payloads = load(spark, f"{data_root}/sf0.01", "bar_payloads")
    root = tempfile.mkdtemp(prefix="dailyrun-")
    wide = run_from_responses(spark, payloads, root)["indicators"]
    raw = spark.read.parquet(f"{root}/raw_daily")
    assert wide.count() == raw.where("time_period_end IS NOT NULL").count() > 0
    assert spark.read.parquet(f"{root}/quarantine").count() > 0
    assert {"model", "metrics", "predictions", "final"} <= set(list_children(spark, f"{root}/forecast"))
    known = raw.where("time_period_start IS NOT NULL").count()
    assert land_history(spark, payloads, root).where("time_period_start IS NOT NULL").count() == known
    assert quality.daily_run(spark, f"{data_root}/sf0.01").columns[:3] == ["asset_pair", "date", "price_close"]
