"""Exchange gaps and corrections of open hours on hand-worked rows."""

import datetime as dt

from candela.catalog import wide


def test_many_series(spark, data_root):
    got = wide.many_series_indicators(spark, f"{data_root}/sf0.001")
    assert got.count() > 0 and got.groupBy("asset_pair", "date").count().where("count > 1").count() == 0
    assert wide.exchange_spread(spark, f"{data_root}/sf0.001").where("spread_pct < 0").count() == 0
