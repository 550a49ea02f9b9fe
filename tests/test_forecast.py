"""Forecast values on the eight-bar series, skipped series and the stacked output."""

import datetime as dt

import pytest

from candela.operators import forecast as fc

OPENS = [10, 12, 11, 11, 15, 14, 18, 16]


def training(spark, extra=()):
    rows = [('"A"', dt.datetime(2024, 1, 1 + i), float(v)) for i, v in enumerate(OPENS)]
    rows += list(extra)
    return spark.createDataFrame(rows, "asset_pair string, time_period_start timestamp, price_open double")


def test_fit_and_predict(spark):
    model = fc.fit(fc.observations(training(spark))).collect()[0]
    assert model.drift == pytest.approx(0.857143, abs=1e-6)
    assert model.sigma == pytest.approx(2.478479, abs=1e-6)
    preds = {r.ts.day: r for r in fc.predict(fc.fit(fc.observations(training(spark)))).collect()}
    assert preds[9].forecast == pytest.approx(16.8571, abs=1e-4)
    assert preds[9].lower_bound == pytest.approx(11.6640, abs=1e-4)
    assert preds[10].upper_bound == pytest.approx(25.5040, abs=1e-4)
    assert preds[15].lower_bound == pytest.approx(3.8240, abs=1e-4)
    assert preds[15].upper_bound == pytest.approx(40.1760, abs=1e-4)


def test_gaps_are_weighted(spark):
    # Every other day: the differences over two days still give one sigma per day.
    rows = [("G", dt.datetime(2024, 1, 1 + 2 * i), float(v)) for i, v in enumerate(OPENS)]
    df = spark.createDataFrame(rows, "asset_pair string, time_period_start timestamp, price_open double")
    m = fc.fit(fc.observations(df)).collect()[0]
    assert m.span_days == 14 and m.drift == pytest.approx(6 / 14)


def test_skipped_series_and_stack(spark):
    extra = [("S", dt.datetime(2024, 1, 1), 1.0), ("S", dt.datetime(2024, 1, 2), 2.0),
             ("D", dt.datetime(2024, 1, 1), 1.0), ("D", dt.datetime(2024, 1, 1), 2.0), ("D", dt.datetime(2024, 1, 2), 2.0),
             ("N", dt.datetime(2024, 1, 1), float("nan")), ("N", dt.datetime(2024, 1, 2), 1.0), ("N", dt.datetime(2024, 1, 3), 1.0),
             ("Z", dt.datetime(2024, 1, 1), None)]
    t = training(spark, extra)
    skipped = {r.asset_pair: (r.reason, r.n_obs) for r in fc.skipped(t).collect()}
    assert skipped == {"S": ("too_few", 2), "D": ("duplicate_ts", 3), "N": ("non_finite", 3), "Z": ("too_few", 0)}
    preds = fc.predict(fc.fit(fc.observations(t)))
    stacked = fc.with_actuals(t, preds).collect()
    assert len(stacked) == len(OPENS) + len(extra) + 7
    assert {r.asset_pair for r in stacked if r.forecast is not None} == {"A"}


def test_metrics_hold_out_last_seven(spark):
    rows = [("L", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 100.0 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "asset_pair string, time_period_start timestamp, price_open double")
    m = fc.evaluate(fc.observations(df)).collect()[0]
    assert m.n_holdout == 7 and m.mae == pytest.approx(0.0, abs=1e-9) and m.coverage == 1.0
