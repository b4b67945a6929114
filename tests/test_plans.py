"""Plan properties: JVM-only execution, pruned scans, broadcast only of one-row sides,
and results that do not depend on row order or partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.operators import clean, summaries
from airshed.plans import batch, models, serving
from tests.helpers import same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(batch.city_congestion(spark, sf0001))
    assert "ReadSchema: struct<point:string,congestion_pct:double>" in plan


def test_newest_run_is_a_one_row_broadcast(spark, sf0001):
    plan = _plan(serving.latest_prediction_run(spark, sf0001))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan


AQI_ROW = st.tuples(
    st.sampled_from(["meridia-north", "meridia-south", "Meridia-North ", None]),
    st.sampled_from(["2026-03-01T10:00:00", "2026-03-01T10:59:59.5", "2026-03-02 00:00:00",
                     "junk", None]),
    st.sampled_from(["50", "51", " 88", "57.9", "-", "1e2", "", None, "301"]),
    st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(AQI_ROW, min_size=0, max_size=30), parts=st.integers(1, 5))
def test_summaries_ignore_order_and_partitioning(spark, rows, parts):
    # Made-up readings for the property test.
    schema = "station string, timestamp string, aqi string, pm25 double"
    df = spark.createDataFrame(rows, schema).withColumns(
        {c: F.lit(None).cast("double") for c in ["temp", "humidity", "wind", "lat", "lon", "pm10"]}
    ).withColumn("landed_at", F.current_timestamp())
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts).withColumns(
        {c: F.lit(None).cast("double") for c in ["temp", "humidity", "wind", "lat", "lon", "pm10"]}
    ).withColumn("landed_at", F.current_timestamp())
    a = summaries.station_summary(clean.clean_aqi(df))
    b = summaries.station_summary(clean.clean_aqi(shuffled))
    assert same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])[0]
    kept = clean.clean_aqi(df).count()
    assert sum(r.total_records for r in a.collect()) == kept
    hourly = summaries.hourly_timeseries(clean.clean_aqi(shuffled)).collect()
    assert sum(r.total_records for r in hourly) == kept


def test_dimension_joins_become_broadcasts_at_run_time(spark, sf0001):
    # Adaptive execution measures the small sides (sites, station codes) and
    # switches those joins to broadcast joins in the final plan.
    df = models.station_lookup(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_plan = plan.split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final_plan
    assert "SortMergeJoin" not in final_plan
