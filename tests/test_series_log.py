"""Jobs on tables stored by a hash of the series: they touch only delivered series and equal a plain computation.

All bars are made up for the tests.
"""

import datetime as dt
import glob
import random
import statistics

from candela.functions import buckets_of
from candela.operators.deliveries import first_delivery_bars
from candela.operators.staging import staged_series
from candela.plans import analytics as an
from candela.schema import FEED_SCHEMA
from candela.sources.series_log import SeriesLog
from candela.streaming import alerts
from tests.compare import diff

START = dt.datetime(2024, 1, 1)


def bar(series, number, hours, close, volume, fetched):
    start = None if number is None else START + dt.timedelta(hours=number * hours)
    end = start and start + dt.timedelta(hours=hours)
    return (start, end, start, start, close, close, close, close, volume, 1, series, START + dt.timedelta(days=fetched))


def opened(df):
    """The partition filters of the scans in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]


def test_update_writes_only_the_rows_it_affects(spark, tmp_path):
    series = ["A", "B", "C", "D"]
    first = [bar(s, n, 24, 100.0 + n % 7 + i, 5.0, 60) for i, s in enumerate(series) for n in range(50) if n != 40]
    late = [bar("B", 40, 24, 250.0, 5.0, 70), bar("B", 50, 24, 90.0, None, 70), bar("B", 3, 24, 999.0, 1.0, 70), bar("B", None, 24, 1.0, 1.0, 70), bar(None, 3, 24, 1.0, 1.0, 70)]
    feed = lambda rows: spark.createDataFrame(rows, FEED_SCHEMA)
    bars, table = str(tmp_path / "bars"), str(tmp_path / "indicators")
    an.full_build(spark, feed(first), bars, table)
    stored = set(glob.glob(f"{tmp_path}/*/v=*/*/*.parquet"))
    got = an.incremental_update(spark, bars, table, feed(late))

    added = set(glob.glob(f"{tmp_path}/*/v=*/*/*.parquet")) - stored
    assert stored <= set(glob.glob(f"{tmp_path}/*/v=*/*/*.parquet")) and len({f.split("series_bucket=")[1].split("/")[0] for f in added}) == 1
    log = SeriesLog(spark, table, an.INDICATOR_SCHEMA)
    assert [(r.asset_pair, r.date) for r in log.read().where("v = 2").orderBy("date").collect()] == [("B", (START + dt.timedelta(days=n + 1)).date()) for n in range(40, 51)]
    assert SeriesLog(spark, bars, an.DATED_BAR_SCHEMA).read().where("v = 2").count() == 2
    full = an.indicator_frame(staged_series(first_delivery_bars(feed(first + late))))
    assert diff(got.toPandas(), full.select(*got.columns).toPandas()) is None

    again = an.incremental_update(spark, bars, table, feed(late))
    assert log.read().where("v = 3").count() == 0 and again.count() == got.count()
    assert "series_bucket" in opened(log.read(buckets_of(feed(late))))[0]


def spikes(rows):
    """Current bars whose volume exceeds twice the mean of the 30 before, series by series."""
    newest = {}
    for row in sorted(rows, key=lambda r: r[-1]):
        if row[0] is not None and row[10] is not None:
            newest[row[10], row[0]] = row[8]
    out = []
    for series in {s for s, _ in newest}:
        volumes = sorted((start, v) for (s, start), v in newest.items() if s == series)
        for i, (start, volume) in enumerate(volumes):
            before = [v for _, v in volumes[max(0, i - 30) : i] if v is not None]
            if volume is not None and before and volume > 2 * statistics.fmean(before):
                out.append((series, start, volume, round(statistics.fmean(before), 9)))
    return sorted(out)


def test_spike_stream_equals_a_plain_run_and_reads_only_touched_series(spark, tmp_path):
    pick = random.Random(3)
    volume = lambda: pick.choice([None, 1.0, 2.0, 3.0, 4.0, 20.0])
    deliveries = [
        [bar(s, n, 1, 1.0, volume(), 10) for s in "ABC" for n in range(45)],
        [bar("B", n, 1, 1.0, volume(), 11) for n in range(20, 60)] + [bar(None, 1, 1, 1.0, 9.0, 11), bar("B", None, 1, 1.0, 9.0, 11)],
        [bar("A", 0, 1, 1.0, 500.0, 12)] * 2,
    ]
    source, root, checkpoint = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        alerts.volume_spike_stream(spark, source, root, checkpoint)
        got = sorted((r.asset_pair, r.time_period_start, r.volume_traded, round(r.avg_volume_30, 9)) for r in alerts.read_alerts(spark, root).collect())
        assert got and got == spikes([row for done in deliveries[: number + 1] for row in done])
    read = alerts.touched_deliveries(spark, root, 2)
    assert {r.asset_pair for r in read.collect()} == {"A"} and any("series_bucket" in f for f in opened(read))
