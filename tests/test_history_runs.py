"""The stored bar history equals applying its runs one by one, and can be read as each run left it."""

import datetime as dt
import tempfile

import pytest

from candela.catalog import quality, streams
from candela.catalog.ingest import daily_history_ingest, hourly_latest_ingest
from candela.catalog.landing import payload_landing
from candela.operators import snapshot as snap
from candela.plans import analytics as an
from candela.plans import history as hist
from candela.sources.tables import load
from tests.compare import diff

RUNS = hist.daily_run_times("2024-02-28", "2024-03-04")
COLS = [*hist.KEY, *hist.VALUES, "updated_at", "valid_from", "valid_to"]


@pytest.mark.parametrize("hard_deletes", [True, False])
def test_every_run_is_stored(spark, data_root, hard_deletes):
    feed = load(spark, f"{data_root}/sf0.001", "daily_bar_feed")
    feed = feed.unionByName(feed.limit(40).selectExpr(*[f"{c} + 1 as {c}" if c == "price_close" else c for c in feed.columns]))
    root = tempfile.mkdtemp(prefix="history-")
    hist.run_snapshots(spark, feed, RUNS[:2], root, hard_deletes, runs_per_job=2)
    hist.run_snapshots(spark, feed, RUNS, root, hard_deletes, runs_per_job=3)
    log = hist.RunLog(spark, feed, f"{root}/versions")
    assert log.last_run() == len(RUNS)
    expected = spark.createDataFrame([], log.schema)
    for number, run_at in enumerate(RUNS, 1):
        source = hist.presence(feed, [run_at]).drop("_k")
        expected = snap.scd2_step(expected, source, hist.KEY, run_at, hard_deletes)
        expected = spark.createDataFrame(expected.collect(), expected.schema)
        assert diff(log.read(number).select(*COLS).toPandas(), expected.select(*COLS).toPandas()) is None


def test_incremental_indicators_with_missing_dates(spark, data_root):
    root = f"{data_root}/sf0.001"
    feed = load(spark, root, "daily_bar_feed")
    undated = feed.selectExpr(*["CASE WHEN day(time_period_start) % 5 = 0 AND fetched_at < '2024-03-01' THEN NULL ELSE time_period_end END AS time_period_end" if c == "time_period_end" else c for c in feed.columns])
    base = tempfile.mkdtemp(prefix="incremental-")
    an.full_build(spark, undated.filter("fetched_at < '2024-03-01'"), f"{base}/bars", f"{base}/indicators")
    got = an.incremental_update(spark, f"{base}/bars", f"{base}/indicators", undated.filter("fetched_at >= '2024-03-01'"))
    full = an.refresh_indicators(spark, undated, f"{base}/full")
    cols = ["asset_pair", "date", "ma_7_day", "rsi_14_day"]
    assert diff(got.select(*cols).toPandas(), full.select(*cols).toPandas()) is None


@pytest.mark.parametrize("stream,batch", [
    (streams.stream_insert_only, daily_history_ingest), (streams.stream_upsert, hourly_latest_ingest), (streams.stream_payload_landing, payload_landing),
])
def test_stream_equals_batch(spark, data_root, stream, batch):
    root = f"{data_root}/sf0.001"
    expected = batch(spark, root)
    assert diff(stream(spark, root).select(*expected.columns).toPandas(), expected.toPandas()) is None


def test_text_in_csv_keeps_its_spaces(spark):
    from candela.schema import BAR_SCHEMA
    from candela.sources.csv_bars import read_csv_bars, write_csv_bars

    path = tempfile.mkdtemp(prefix="bars-") + "/batch"
    row = [None] * (len(BAR_SCHEMA.fields) - 1) + [" A_B "]
    write_csv_bars(spark.createDataFrame([row], BAR_SCHEMA), path)
    assert read_csv_bars(spark, path).first()["asset_pair"] == " A_B "


def test_indicator_snapshots_store_only_changes(spark, tmp_path):
    """Two runs over values made up for the test: a new date, a changed value, a date that left."""
    table = lambda rows: spark.createDataFrame(rows, "asset_pair string, date date, price_close double")
    day = lambda d: dt.date(2024, 3, d)
    first = table([("A", day(1), 1.0), ("A", day(2), 2.0), ("B", day(1), 3.0), ("C", None, 4.0)])
    second = table([("A", day(1), 1.0), ("A", day(2), 9.0), ("A", day(3), 5.0)])
    assert an.snapshot_indicator(spark, first, str(tmp_path), "2024-03-04 00:00:00") == 1
    assert an.snapshot_indicator(spark, second, str(tmp_path), "2024-03-05 00:00:00") == 2
    history = an.indicator_history(spark, first, str(tmp_path))
    written = spark.read.parquet(history.table.version_path(2))
    assert sorted((r.asset_pair, r.date) for r in written.collect()) == [("A", day(3)), ("B", day(1))]
    at = lambda d: dt.datetime(2024, 3, d)
    one = [("A", day(1), 1.0, at(1), None), ("A", day(2), 2.0, at(2), None), ("B", day(1), 3.0, at(1), None)]
    two = [*one[:2], ("A", day(3), 5.0, at(3), None), ("B", day(1), 3.0, at(1), at(5))]
    columns = ["asset_pair", "date", "price_close", "valid_from", "valid_to"]
    read = lambda run: sorted(map(tuple, history.read(run).select(*columns).collect()))
    assert read(1) == sorted(one) and read(2) == sorted(two)


def test_stored_states_change_nothing_but_what_is_read(spark, data_root, tmp_path):
    feed = load(spark, f"{data_root}/sf0.001", "daily_bar_feed")
    hist.run_snapshots(spark, feed, RUNS, str(tmp_path), runs_per_job=2)
    plain = hist.RunLog(spark, feed, f"{tmp_path}/versions")
    expected = [plain.read(run).select(*COLS).toPandas() for run in range(1, len(RUNS) + 1)]
    plain.states.replace(plain.read(4), version=4)
    for run, want in enumerate(expected, 1):
        assert diff(plain.read(run).select(*COLS).toPandas(), want) is None
    assert not [path for path in plain.read(6).inputFiles() if "/v=000002/" in path]
