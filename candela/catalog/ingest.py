"""Ingest jobs run over every landed delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans import ingest as ing
from candela.schema import BAR_SCHEMA
from candela.session import work_dir
from candela.sources.bar_log import BarLog
from candela.sources.storage import VersionedTable
from candela.sources.tables import load

FIRST_RUN = "2024-03-31 00:00:00"  # the backfill takes all that was fetched before


def daily_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every daily delivery landed insert-only into a new raw daily table."""
    path = work_dir(spark, "raw_daily")
    ing.ingest_daily(spark, load(spark, root, "daily_bar_feed"), path)
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def hourly_latest_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly delivery upserted into a new raw hourly table; the newest delivery wins."""
    path = work_dir(spark, "raw_hourly")
    ing.ingest_hourly_changes(spark, ing.hourly_runs(load(spark, root, "hourly_bar_feed"), FIRST_RUN), path).unpersist()
    return BarLog(spark, path).read().select(*BAR_SCHEMA.fieldNames())


def hourly_changed_days(spark: SparkSession, root: str) -> DataFrame:
    """The days of each series that each hourly run changed, from a backfill and the hourly runs after it."""
    base = work_dir(spark, "hourly_changes")
    changes = ing.ingest_hourly_changes(spark, ing.hourly_runs(load(spark, root, "hourly_bar_feed"), FIRST_RUN), f"{base}/raw_hourly")
    report = VersionedTable(spark, f"{base}/report")
    report.replace(ing.changed_days(changes))
    changes.unpersist()
    BarLog(spark, f"{base}/raw_hourly").compact()
    return report.read()


def hourly_refresh_with_purge(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly run applied with its two-hour purge, as the project runs it."""
    path = work_dir(spark, "raw_hourly_purged")
    ing.ingest_hourly_with_purge(spark, load(spark, root, "hourly_bar_feed"), path)
    return VersionedTable(spark, path, BAR_SCHEMA).read()


_BARS = ", ".join(BAR_SCHEMA.fieldNames())

DAILY_HISTORY_INGEST_SQL = f"""
WITH f AS (
  SELECT date_trunc('day', time_period_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time_period_start,
    * EXCLUDE (time_period_start) FROM daily_bar_feed
)
SELECT {_BARS} FROM f
QUALIFY time_period_start IS NULL OR asset_pair IS NULL
   OR fetched_at = min(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)"""

HOURLY_LATEST_INGEST_SQL = f"""
SELECT {_BARS} FROM hourly_bar_feed
QUALIFY time_period_start IS NULL OR asset_pair IS NULL
   OR fetched_at = max(fetched_at) OVER (PARTITION BY asset_pair, time_period_start)"""

# A row survives when its start is NULL, or when it belongs to the newest run that delivered its
# key and starts before the next run of its series minus two hours.
HOURLY_REFRESH_WITH_PURGE_SQL = f"""
WITH runs AS (
  SELECT asset_pair, fetched_at, lead(fetched_at) OVER (PARTITION BY asset_pair ORDER BY fetched_at) AS next_run
  FROM (SELECT DISTINCT asset_pair, fetched_at FROM hourly_bar_feed)
),
r AS (
  SELECT h.*, runs.next_run,
    max(h.fetched_at) OVER (PARTITION BY h.asset_pair, h.time_period_start) AS newest
  FROM hourly_bar_feed h JOIN runs USING (asset_pair, fetched_at)
)
SELECT {_BARS} FROM r
WHERE time_period_start IS NULL
   OR (fetched_at = newest AND (next_run IS NULL OR time_period_start < next_run - INTERVAL 2 hour))"""


HOURLY_CHANGED_DAYS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN fetched_at < TIMESTAMPTZ '{FIRST_RUN}+00' THEN TIMESTAMPTZ '{FIRST_RUN}+00'
    ELSE date_trunc('hour', fetched_at) + INTERVAL 1 hour END AS run_end
  FROM hourly_bar_feed WHERE time_period_start IS NOT NULL
),
newest AS (
  SELECT DISTINCT * FROM f QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY asset_pair, time_period_start, run_end)
),
states AS (
  SELECT run_end, asset_pair, time_period_start,
    list_sort(list(CAST(struct_pack(a := time_period_end, b := time_open, c := time_close, d := price_open, e := price_high,
      f := price_low, g := price_close, h := volume_traded, i := trades_count) AS VARCHAR))) AS bars
  FROM newest GROUP BY ALL
),
steps AS (
  SELECT *, lag(bars) OVER (PARTITION BY asset_pair, time_period_start ORDER BY run_end) AS last FROM states
)
SELECT run_end, asset_pair, CAST(time_period_start AT TIME ZONE 'UTC' AS DATE) AS bar_day,
  count(*) FILTER (last IS NULL) AS n_new, count(*) FILTER (last IS NOT NULL AND bars <> last) AS n_revised
FROM steps WHERE last IS NULL OR bars <> last GROUP BY ALL"""
