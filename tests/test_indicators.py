"""Indicator values on a hand-sized series, and properties of the per-series windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators import indicators as ind

CLOSES = [10, 12, 11, 11, 15, 14, 18, 16]
VOLUMES = [5, 4, 0, None, 3, 7, 9, 8]
# date, ma_7, ma_30, vol_7, vol_30, avg_gain, avg_loss, rsi, ratio
EXPECTED = [
    (2, 10, 10, None, None, 0, 0, 100, 2),
    (3, 11, 11, 1.4142, 1.4142, 1, 0, 100, 3),
    (4, 11, 11, 1, 1, 0.6667, 0.3333, 66.6667, None),
    (5, 11, 11, 0.8165, 0.8165, 0.5, 0.25, 66.6667, None),
    (6, 11.8, 11.8, 1.9235, 1.9235, 1.2, 0.2, 85.7143, 5),
    (7, 12.1667, 12.1667, 1.9408, 1.9408, 1, 0.3333, 75, 2),
    (8, 13, 13, 2.8284, 2.8284, 1.4286, 0.2857, 83.3333, 2),
    (9, 13.8571, 13.375, 2.6726, 2.8253, 1.25, 0.5, 71.4286, 2),
]


def bars(spark, closes, volumes=None, series="A", start_day=1):
    rows = []
    for i, c in enumerate(closes):
        start = dt.datetime(2024, 1, start_day) + dt.timedelta(days=i)
        v = None if volumes is None else volumes[i]
        rows.append((series, (start + dt.timedelta(days=1)).date(), start, None if c is None else float(c), None if v is None else float(v)))
    return spark.createDataFrame(rows, "asset_pair string, date date, time_period_start timestamp, price_close double, volume_traded double")


def test_worked_example_series(spark):
    df = ind.all_indicators(bars(spark, CLOSES, VOLUMES)).orderBy("date").collect()
    for row, exp in zip(df, EXPECTED):
        day, ma7, ma30, v7, v30, g, loss, rsi, ratio = exp
        assert row.date.day == day
        for got, want in [(row.ma_7_day, ma7), (row.ma_30_day, ma30), (row.volatility_7_day, v7),
                          (row.volatility_30_day, v30), (row.avg_gain, g), (row.avg_loss, loss),
                          (row.rsi_14_day, rsi), (row.price_volume_ratio, ratio)]:
            if want is None:
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-4)


def test_flat_and_falling_series(spark):
    flat = ind.rsi(bars(spark, [5] * 10)).collect()
    assert all(r.rsi_14_day == 100 for r in flat)
    falling = ind.rsi(bars(spark, list(range(40, 0, -1)))).orderBy("date").collect()
    assert falling[0].rsi_14_day == 100
    assert all(r.rsi_14_day == 0 for r in falling[1:])


def test_null_close_gives_zero_gain_and_loss(spark):
    df = ind.gains_losses(bars(spark, [10, None, 12, 13])).orderBy("date").collect()
    assert [(r.gain, r.loss) for r in df] == [(0, 0), (0, 0), (0, 0), (1, 0)]


def test_series_never_mix_and_frames_slide(spark):
    a = bars(spark, [float(i) for i in range(1, 41)], series="A")
    b = bars(spark, [float(100 + i) for i in range(1, 41)], series="B")
    both = ind.moving_avg(a.unionByName(b)).filter("asset_pair = 'A'").orderBy("date").collect()
    alone = ind.moving_avg(a).orderBy("date").collect()
    assert [(r.ma_7_day, r.ma_30_day) for r in both] == [(r.ma_7_day, r.ma_30_day) for r in alone]
    assert alone[-1].ma_30_day == pytest.approx(sum(range(11, 41)) / 30)


def test_rsi_bounds_on_real_bars(spark, data_root):
    from candela.catalog.indicators import rsi

    out = rsi(spark, f"{data_root}/sf0.01").agg(F.min("rsi_14_day"), F.max("rsi_14_day")).first()
    assert 0 <= out[0] <= out[1] <= 100


def test_volume_spike_excludes_current_bar(spark):
    df = ind.volume_spikes(bars(spark, [1] * 4, [1, 1, 5, None])).orderBy("date").collect()
    assert [r.is_spike for r in df] == [False, False, True, False]
    assert df[0].avg_volume_30 is None
