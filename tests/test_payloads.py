"""Parsing API response bodies; the bodies below are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from candela.plans.landing import land_payloads, read_landed

BAR = (
    '{"time_period_start":"2024-01-01T10:00:00.1234567Z","time_period_end":"2024-01-01T11:00:00.0000000Z",'
    '"time_open":"2024-01-01T10:00:01.0000000Z","time_close":"2024-01-01T10:59:59.0000000Z",'
    '"price_open":1.5,"price_high":2,"price_low":1,"price_close":%s,"volume_traded":%s,"trades_count":7}'
)
HEADER = "time_period_start,time_period_end,time_open,time_close,price_open,price_high,price_low,price_close,volume_traded,trades_count,asset_pair"
LINE = '2024-01-01T00:00:00.0000000Z,2024-01-02T00:00:00.0000000Z,2024-01-01T00:00:01.0000000Z,2024-01-01T23:59:59.0000000Z,1,2,0.5,1.5,%s,3,"X_Y"'

BODIES = [
    (1, 200, "json", "[" + BAR % ("1.75", "null") + "," + BAR % ("1.8", "3.5") + "]"),
    (2, 200, "json", "[" + BAR % ('"n/a"', "1") + "]"),
    (3, 200, "json", "[]"),
    (4, 200, "json", "[" + BAR % ("1", "1")[:40]),
    (5, 429, "json", '{"error": "quota"}'),
    (6, 200, "csv", HEADER + "\n" + LINE % "" + "\n" + LINE % "4.5" + "\n"),
    (7, 200, "csv", HEADER + "\n" + LINE % "n/a" + "\n"),
    (8, 200, "csv", HEADER + "\n"),
    (9, 200, "csv", HEADER + "\n" + LINE % "1,2" + "\n"),
    (10, 200, "json", "[" + BAR % ("1", "1") + "] and more"),
    (11, 200, "json", BAR % ("1", "1")),
    *[(20 + i, 200, "json", "[" + BAR % ("1", "1") + end) for i, end in enumerate(["]}", "]} more", '],"x":1', "],[]] y", "],[]", "]]", "],"])],
    (30, 200, "json", ""),
    (31, 200, "json", "null"),
    (32, 200, "json", "  [" + BAR % ("1", "1") + "]\n"),
]


def payloads(spark):
    rows = [(i, "history", "1DAY", "EX_SPOT_AAA_USD", dt.datetime(2024, 1, 1), "", s, f, b) for i, s, f, b in BODIES]
    return spark.createDataFrame(
        rows,
        "payload_id long, endpoint string, period_id string, asset_pair string, requested_at timestamp, "
        "request_params string, status_code int, body_format string, body string",
    )


def test_landed_symbols_are_exact(spark, tmp_path):
    symbols = {1: "", 6: "A\nB\r\n%0A", 32: 'C,"D" %'}
    rows = payloads(spark).replace({"EX_SPOT_AAA_USD": None}, subset="asset_pair")
    named = rows.withColumn("asset_pair", F.create_map(*[F.lit(x) for pair in symbols.items() for x in pair])[F.col("payload_id")])
    land_payloads(spark, named, str(tmp_path / "bars"), str(tmp_path / "errors"))
    assert {r.payload_id: r.asset_pair for r in read_landed(spark, str(tmp_path / "bars")).collect()} == symbols
