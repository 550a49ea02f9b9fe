"""Type-2 snapshots and data-quality checks on hand-sized rows."""

import datetime as dt

from candela.operators import quality as qa
from candela.operators import snapshot as snap

KEY = ["k"]
SRC = "k string, v double, updated_at timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def src(spark, items):
    return spark.createDataFrame([(k, float(v), day(u)) for k, v, u in items], SRC)


def empty_history(spark):
    return spark.createDataFrame([], snap.snapshot_schema(src(spark, []).schema))


RUNS = [
    (10, [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)]),
    (20, [("a", 2, 15), ("b", 9, 1), ("d", 1, 12)]),
    (30, [("a", 2, 15), ("b", 9, 1), ("d", 1, 12)]),
    (40, [("a", 2, 15), ("b", 9, 1), ("d", 1, 12), ("c", 1, 1)]),
]


def versions(df):
    return sorted(
        (r.k, r.v, r.valid_from, r.valid_to) for r in df.select("k", "v", "valid_from", "valid_to").collect()
    )


def test_runs_with_hard_deletes(spark):
    h = empty_history(spark)
    counts = []
    for as_of, items in RUNS:
        h = snap.scd2_step(h, src(spark, items), KEY, day(as_of), hard_deletes=True)
        h = spark.createDataFrame(h.collect(), h.schema)
        counts.append(h.count())
    assert counts == [3, 5, 5, 6]
    v = versions(h)
    assert ("a", 1.0, day(1), day(15)) in v and ("a", 2.0, day(15), None) in v
    assert ("b", 1.0, day(1), None) in v
    assert ("c", 1.0, day(1), day(20)) in v and ("c", 1.0, day(20), None) in v
    opens = [x for x in v if x[3] is None]
    assert len({x[0] for x in opens}) == len(opens)


def test_many_runs_equal_run_by_run(spark):
    for hard in (True, False):
        h = empty_history(spark)
        for as_of, items in RUNS:
            h = snap.scd2_step(h, src(spark, items), KEY, day(as_of), hard_deletes=hard)
        presence = spark.createDataFrame(
            [(k, i + 1, float(v), day(u)) for i, (_, items) in enumerate(RUNS) for k, v, u in items],
            "k string, _k int, v double, updated_at timestamp",
        )
        fast = snap.scd2_runs(empty_history(spark), presence, [day(a) for a, _ in RUNS], KEY, hard)
        assert versions(fast) == versions(h)
        # Two runs at once after two single runs give the same history too.
        h2 = empty_history(spark)
        for as_of, items in RUNS[:2]:
            h2 = snap.scd2_step(h2, src(spark, items), KEY, day(as_of), hard_deletes=hard)
        rest = presence.filter("_k > 2").selectExpr("k", "_k - 2 AS _k", "v", "updated_at")
        h2 = snap.scd2_runs(h2, rest, [day(a) for a, _ in RUNS[2:]], KEY, hard)
        assert versions(h2) == versions(h)


def test_quality_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "date int")
    nn = qa.not_null_counts(df, ["date"]).collect()[0]
    assert nn.failures == 2 and not nn.passed
    dup = qa.unique_check(df.withColumn("asset_pair", df.date * 0), ["asset_pair", "date"], "date").collect()[0]
    assert dup.failures == 1 and not dup.passed
    empty = spark.createDataFrame([], "date int, asset_pair int")
    assert qa.not_null_counts(empty, ["date"]).collect()[0].passed
    assert qa.unique_check(empty, ["asset_pair", "date"], "date").collect()[0].passed


def test_validate_bar_reasons(spark):
    t = dt.datetime(2024, 1, 1)
    e = t + dt.timedelta(days=1)
    rows = [
        (None, e, 1.0, 2.0, 0.5, 1.5, 1.0, 1, "A"),
        (t, t, 1.0, 2.0, 0.5, 1.5, 1.0, 1, "A"),
        (t, e, None, 2.0, 0.5, 1.5, 1.0, 1, "A"),
        (t, e, 1.0, 0.5, 2.0, 1.5, 1.0, 1, "A"),
        (t, e, 1.0, 2.0, 0.5, 1.5, -1.0, 1, "A"),
        (t, e, 1.0, 2.0, 0.5, 1.5, None, None, "A"),
    ]
    df = spark.createDataFrame(
        rows,
        "time_period_start timestamp, time_period_end timestamp, price_open double, price_high double, "
        "price_low double, price_close double, volume_traded double, trades_count long, asset_pair string",
    )
    clean, bad = qa.validate_bars(df)
    assert [r.reason for r in bad.collect()] == ["null_key", "bad_period", "null_price", "bad_range", "negative"]
    assert clean.count() == 1
