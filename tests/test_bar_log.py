"""The raw hourly table writes only what a delivery changes; bars are made up for the test."""

import datetime as dt
import os

from candela.plans.ingest import changed_days, ingest_hourly, ingest_hourly_changes
from candela.schema import BAR_COLUMNS, BAR_SCHEMA
from candela.sources.bar_log import BarLog
from candela.sources.storage import VersionedTable

T0 = dt.datetime(2024, 3, 1)
SCHEMA = "asset_pair string, time_period_start timestamp, price_close double, fetched_at timestamp, run long"


def deliveries(spark, rows):
    """Rows of series, hour of the bar, close, hour of the delivery and run."""
    at = lambda hour: None if hour is None else T0 + dt.timedelta(hours=hour)
    df = spark.createDataFrame([(s, at(h), c, at(f), r) for s, h, c, f, r in rows], SCHEMA)
    others = [f for f in BAR_SCHEMA.fields if f.name not in df.columns]
    return df.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in others])


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def rows(df):
    return sorted(map(repr, df.select(*BAR_COLUMNS).collect()))


BATCHES = [
    [("A", h, 1.0, 50, 1) for h in range(48)] + [("B", 3, 2.0, 50, 1)] * 2 + [("A", None, 9.0, 50, 1)],
    [("A", 30, 1.5, 51, 2)],
    [("A", 30, 1.5, 52, 3), ("B", 3, 2.0, 52, 3), ("C", 60, None, 52, 3), ("A", None, 9.0, 52, 3)],
    [("C", 60, None, 53, 4), ("C", 60, 4.0, 54, 5), ("C", 60, None, 55, 6), ("A", 1, 7.0, 49, 6)],
]


def test_only_changed_bars_are_written(spark, tmp_path):
    log, root = BarLog(spark, str(tmp_path)), str(tmp_path)
    ingest_hourly_changes(spark, deliveries(spark, BATCHES[0]), root)
    assert len(log.compact()) == 3
    before = files(root)
    changes = ingest_hourly_changes(spark, deliveries(spark, BATCHES[1]), root)
    added = files(root).keys() - before.keys()
    assert before.items() <= files(root).items() and len(added) == 1
    assert spark.read.parquet(*added).count() == 1
    assert [tuple(r) for r in changed_days(changes).collect()] == [(dt.datetime(1970, 1, 1, 0, 0, 2), "A", dt.date(2024, 3, 2), 0, 1)]
    assert log.compact() == ["bar_day=2024-03-02"]
    assert before.items() <= files(root).items()


def test_equals_the_table_that_is_written_in_full(spark, tmp_path):
    for number, batch in enumerate(BATCHES):
        batch = deliveries(spark, batch)
        late = batch.where("fetched_at >= '2024-03-03 02:00:00'")  # a full rewrite takes late files of old deliveries too
        ingest_hourly(spark, late, str(tmp_path / "full"))
        ingest_hourly_changes(spark, batch, str(tmp_path / "log"))
        log = BarLog(spark, str(tmp_path / "log"))
        expected = rows(VersionedTable(spark, str(tmp_path / "full"), BAR_SCHEMA).read())
        assert rows(log.read()) == expected
        if number % 2:
            log.compact()
            assert rows(log.read()) == expected
    assert rows(log.read([dt.date(2024, 3, 3)])) == rows(log.read().where("to_date(time_period_start) = '2024-03-03'"))
    paths = log.read([dt.date(2024, 3, 3)]).inputFiles()
    assert paths and all("bar_day=2024-03-03" in path for path in paths)


def test_runs_in_one_batch_equal_runs_one_by_one(spark, tmp_path):
    together = ingest_hourly_changes(spark, deliveries(spark, sum(BATCHES, [])), str(tmp_path / "a"))
    alone = [ingest_hourly_changes(spark, deliveries(spark, [r for r in sum(BATCHES, []) if r[4] == run]), str(tmp_path / "b")) for run in range(1, 7)]
    assert sorted(changed_days(together).collect()) == sorted(r for c in alone for r in changed_days(c).collect())
    assert rows(BarLog(spark, str(tmp_path / "a")).read()) == rows(BarLog(spark, str(tmp_path / "b")).read())
