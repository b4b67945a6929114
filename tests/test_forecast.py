"""Golden cases for the rule forecast: every regime, with and without traffic."""

from pyspark.sql import functions as F

from airshed.operators import clean, forecast, summaries
from airshed.sources import schemas

# Made-up readings for the test: (station, timestamp, aqi, pm25, humidity, wind).
AQI_ROWS = [
    ("meridia-north", "2024-01-01T10:00:00", "100", 40.0, 80.0, 1.0),
    ("meridia-north", "2024-01-01T10:59:59.999999", "120", None, 80.0, 1.0),
    ("meridia-south", "2024-01-01T11:00:00", "50", 10.0, 60.0, 6.0),
    ("meridia-south", "2024-01-01T11:30:00", "51", 20.0, 60.0, 6.0),
    ("meridia-east", "2024-01-01T17:00:00", "301", 200.0, None, None),
    ("meridia-west", "2024-01-01T17:10:00", "150", 60.0, 70.0, 1.0),
    ("unmapped-site", "2024-01-01T17:20:00", "100", 30.0, 80.0, 5.0),
    ("meridia-north", "2024-01-01T10:30:00", "-", 99.0, 80.0, 1.0),
    (None, "2024-01-01T10:30:00", "70", 99.0, 80.0, 1.0),
    ("meridia-south", "junk", "70", 99.0, 60.0, 6.0),
]
# Made-up traffic readings: (point, current_speed, free_flow_speed, congestion_pct).
TRAFFIC_ROWS = [("sudirman", 15.0, 50.0, 70.0), ("sudirman", 25.0, 50.0, 50.0),
                ("thamrin", 35.0, 50.0, 30.0), ("thamrin", 35.0, 50.0, 30.0),
                ("gatot-subroto", 40.0, 50.0, 20.0), (None, 0.0, 50.0, 100.0)]


def _aqi(spark):
    rows = [(s, t, a, p, None, None, None, None, None, None, h, w, None, None, None)
            for s, t, a, p, h, w in AQI_ROWS]
    df = spark.createDataFrame(rows, schemas.AQI_READINGS)
    return clean.clean_aqi(df.withColumn("landed_at", F.current_timestamp()))


def _traffic(spark):
    rows = [(p, "2024-01-01T10:00:00", None, None, c, f, None, None, g, None, None)
            for p, c, f, g in TRAFFIC_ROWS]
    df = spark.createDataFrame(rows, schemas.TRAFFIC_READINGS)
    return clean.clean_traffic(df.withColumn("landed_at", F.current_timestamp()))


def test_city_congestion_is_a_mean_over_rows(spark):
    assert summaries.city_congestion(_traffic(spark)).first().avg_congestion == 40.0
    status = {r.point: (r.avg_congestion, r.traffic_status)
              for r in summaries.traffic_summary(_traffic(spark)).collect()}
    assert status == {"sudirman": (60.0, "Heavy"), "thamrin": (30.0, "Moderate"),
                      "gatot-subroto": (20.0, "Light")}


def test_every_regime_with_and_without_traffic(spark):
    inputs = summaries.forecast_inputs(_aqi(spark))
    with_traffic = {r.station: (r.predicted_aqi_next_hour, r.prediction_category) for r in
                    forecast.rule_forecast(inputs, summaries.city_congestion(_traffic(spark)))
                    .collect()}
    assert with_traffic == {
        "meridia-east": (303, "Very Unhealthy"),          # null humidity and wind: neutral
        "meridia-west": (152, "Unhealthy"),               # neutral
        "meridia-north": (125, "Unhealthy for Sensitive Groups"),  # stagnant
        "unmapped-site": (102, "Unhealthy for Sensitive Groups"),  # neutral
        "meridia-south": (45, "Good"),                    # windy, no traffic term
    }
    no_traffic = {r.station: r.predicted_aqi_next_hour for r in
                  forecast.rule_forecast(inputs, F.lit(0.0)).collect()}
    assert no_traffic == {"meridia-east": 301, "meridia-west": 150, "meridia-north": 121,
                          "unmapped-site": 100, "meridia-south": 45}


def test_station_summary_and_hours_of_the_golden_rows(spark):
    summary = {r.station: (r.avg_aqi, r.avg_pm25, r.total_records)
               for r in summaries.station_summary(_aqi(spark)).collect()}
    assert summary["meridia-north"] == (110.0, 40.0, 2)
    assert summary["meridia-south"] == (50.5, 15.0, 2)
    hours = {r.hour_bucket: (r.max_aqi, r.min_aqi, r.total_records)
             for r in summaries.hourly_timeseries(_aqi(spark)).collect()}
    assert hours == {"2024-01-01 10:00": (120, 100, 2), "2024-01-01 11:00": (51, 50, 2),
                     "2024-01-01 17:00": (301, 100, 3)}


def test_uv_summary_takes_the_highest_daily_maximum(spark):
    # Made-up UV rows: (uv, uv_max).
    df = spark.createDataFrame([(0.0, 8.0), (6.0, 9.0), (None, 7.0)], "uv double, uv_max double")
    row = summaries.uv_summary(df.select(F.col("uv").cast("float").alias("uv"),
                                         F.col("uv_max").cast("float").alias("uv_max"),
                                         F.lit(None).cast("float").alias("ozone"))).first()
    assert (row.avg_uv, row.max_uv, row.total_records) == (3.0, 9.0, 3)


def test_proxy_inputs_turn_missing_pm25_into_zero(spark):
    from airshed.ml import features
    df = spark.createDataFrame([("meridia-north", 110.0, None)],
                               "station string, avg_aqi double, avg_pm25 double")
    row = features.proxy_inputs(df).first()
    assert (row.pm10, row.so2, row.co, row.no2) == (0.0, 0.0, 0.0, 0.0)
    assert abs(row.o3 - 1.1) < 1e-12
