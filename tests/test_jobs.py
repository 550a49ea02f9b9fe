"""Jobs: incremental indicators equal a full rebuild; the daily job's quality gate."""

import datetime as dt
import tempfile

from candela.catalog import quality
from candela.plans import analytics as an
from candela.plans.daily import run_daily_analytics
from candela.schema import FEED_SCHEMA
from candela.sources.storage import VersionedTable, list_children
from candela.sources.tables import load
from tests.compare import diff

COLS = ["asset_pair", "date", "price_close", "ma_7_day", "ma_30_day", "volatility_7_day", "volatility_30_day", "rsi_14_day"]


def test_incremental_equals_full_rebuild(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = quality.incremental_indicators(spark, root).toPandas()
    full = an.refresh_indicators(spark, load(spark, root, "daily_bar_feed"), tempfile.mkdtemp(prefix="full-"))
    assert diff(got, full.select(*COLS).toPandas()) is None


def clean_feed(spark, n=40, series=("A", "B")):
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for s in series:
        for i in range(n):
            start = t0 + dt.timedelta(days=i)
            price = 100.0 + i + (3 if s == "B" else 0)
            rows.append((start, start + dt.timedelta(days=1), start, start, price, price + 1, price - 1, price, 10.0 + i, 5, s,
                         start + dt.timedelta(days=1, hours=8)))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_daily_job_snapshots_only_when_checks_pass(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    ok = run_daily_analytics(spark, clean_feed(spark), root, as_of="2024-03-01 00:00:00")
    assert ok.gate.applied and ok.gate.failed_checks == 0
    assert sorted(list_children(spark, f"{root}/snapshots")) == sorted(an.SNAPSHOT_NAMES)
    assert ok.forecast.final.count() == 80 + 14

    dirty = clean_feed(spark).unionByName(clean_feed(spark).limit(1))
    root2 = tempfile.mkdtemp(prefix="daily-")
    bad = run_daily_analytics(spark, dirty, root2, as_of="2024-03-01 00:00:00")
    assert not bad.gate.applied and bad.gate.failed_checks > 0
    assert list_children(spark, f"{root2}/snapshots") == []
    assert VersionedTable(spark, f"{root2}/forecast/final").read().count() == 80 + 14
    assert VersionedTable(spark, f"{root2}/tables/moving_avg").read().count() == 81
