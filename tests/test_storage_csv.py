"""CSV round trips, per-file rejection, and atomic table replacement."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.schema import BAR_SCHEMA
from candela.sources import csv_bars
from candela.sources.storage import VersionedTable, ensure_table


def bars(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    rows = [
        (t, t, t, t, 1.0, 2.0, 0.5, 1.25, 12.300000000000002, 42, 'EX_SPOT_"Q"_USD'),
        (t, None, None, None, None, None, None, None, None, None, "with,comma"),
        (t, None, None, None, None, None, None, None, None, None, "line\nbreaks\r\nand %0A %"),
        (None, t, t, t, 0.1, 0.2, 0.05, 0.15, 0.0, 0, ""),
        (None, t, t, t, 0.1, 0.2, 0.05, 0.15, 0.0, 0, ""),
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_csv_round_trip_is_exact(spark):
    path = tempfile.mkdtemp(prefix="csvtest-")
    csv_bars.write_csv_bars(bars(spark).limit(1), path)
    csv_bars.write_csv_bars(bars(spark), path, compression="gzip")
    back = csv_bars.read_csv_bars(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, bars(spark).collect()), key=str)


def test_bad_file_rejected_whole(spark):
    root = tempfile.mkdtemp(prefix="csvload-")
    header = ",".join(BAR_SCHEMA.fieldNames())
    good = "2024-01-01,2024-01-02T00:00:00.0000000Z,,,1,2,0.5,1.5,,3,\"A_B\""
    for pid, text in [(1, header + "\n" + good + "\n"), (2, header + "\n" + good + "\n" + good.replace(",1,2", ",n/a,2") + "\n"),
                      (3, header + "\n" + good + ",extra\n")]:
        os.makedirs(f"{root}/payload_id={pid}")
        with open(f"{root}/payload_id={pid}/body.csv", "w") as fh:
            fh.write(text)
    out = csv_bars.load_csv_files_rejecting_bad(spark, root).collect()
    assert [r.payload_id for r in out] == [1]
    assert out[0].time_period_start == dt.datetime(2024, 1, 1) and out[0].volume_traded is None


def test_failfast_load_raises_on_bad_value(spark):
    path = tempfile.mkdtemp(prefix="csvbad-")
    with open(f"{path}/x.csv", "w") as fh:
        fh.write(",".join(BAR_SCHEMA.fieldNames()) + "\n2024-01-01,,,,n/a,,,,,,A\n")
    with pytest.raises(Exception):
        csv_bars.read_csv_bars(spark, path).collect()


def test_replace_reads_its_own_previous_state(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    t.replace(spark.range(5))
    t.replace(t.read().withColumn("id", F.col("id") * 10))
    assert sorted(r.id for r in t.read().collect()) == [0, 10, 20, 30, 40]


def test_failed_replace_keeps_previous_state(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    t.replace(spark.range(3))
    broken = spark.range(3).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        t.replace(broken)
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2]


def test_ensure_keeps_rows_and_schema(spark):
    path = tempfile.mkdtemp(prefix="ensure-") + "/t"
    ensure_table(spark, path, BAR_SCHEMA)
    bars(spark).write.mode("append").parquet(path)
    ensure_table(spark, path, BAR_SCHEMA)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(path).schema == BAR_SCHEMA
