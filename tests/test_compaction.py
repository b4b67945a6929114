"""Compacting landed feeds."""

from pyspark.sql import functions as F

from airshed.plans import batch, compaction, refresh
from airshed.plans import sql as oracle
from airshed.sources import raw
from airshed.sources.schemas import FEED_TABLES
from airshed.sources.tables import read_table
from tests.helpers import assert_matches_sql


def test_compacts_each_feed_once(spark, odd, scratch_dir):
    # One hour of ten days and all unreadable times, since each event hour becomes a folder.
    readable = F.coalesce(F.col("timestamp").startswith("20"), F.lit(False))
    few = ~readable | F.col("timestamp").startswith("2026-04-1") & F.col("timestamp").contains("T03")
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    for table in FEED_TABLES.values():
        rows = read_table(spark, odd, table).where(few)
        rows.unionByName(rows.limit(20)).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    report = compaction.compact_raw_feeds(spark, root, out)
    sql = oracle.load("compact_raw_feeds")
    for table in FEED_TABLES.values():
        sql = sql.replace(f"FROM {table}", f"FROM '{root}/{table}.parquet/*.parquet'")
    assert_matches_sql(report, sql, root)
    assert report.where("removed > 0").count() > 0
    written = raw.read_raw(spark, out, "aqi", fmt="parquet")
    assert compaction.compacted(written).count() == written.count() > 0
    # The jobs that read landed feeds read compacted ones too.
    refresh.refresh(spark, out, f"{scratch_dir}/processed", layout="landed", landed_fmt="parquet")
    summary = spark.read.parquet(f"{scratch_dir}/processed/station_summary")
    window = batch.station_summary_window(spark, out, layout="landed", landed_fmt="parquet")
    assert summary.agg(F.sum("total_records")).first() == window.agg(F.sum("total_records")).first() != (None,)


def test_repeats_are_dropped_in_the_shuffle_that_orders_by_time(spark, sf0001):
    rows = read_table(spark, sf0001, "aqi_readings")
    later = rows.withColumn("landed_at", F.col("landed_at") + F.expr("interval 1 day"))
    once = raw.placed_by_time(rows.unionByName(later), once=True)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == plan.count("Exchange") == 1
    kept, want = once.select(*rows.columns), compaction.compacted(rows)
    assert kept.exceptAll(want).count() == want.exceptAll(kept).count() == 0 < want.count()
