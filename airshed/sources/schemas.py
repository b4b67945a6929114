"""Declared schemas of every input table, so no scan has to infer one."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SITES = _struct(("site", S), ("kind", S), ("lat", D), ("lon", D), ("alias", S))

AQI_FIELDS = [("station", S), ("timestamp", S), ("aqi", S), ("pm25", D), ("pm10", D),
              ("no2", D), ("so2", D), ("co", D), ("o3", D), ("temp", D), ("humidity", D),
              ("wind", D), ("lat", D), ("lon", D)]
WEATHER_FIELDS = [("station", S), ("timestamp", S), ("lat", D), ("lon", D), ("temp", D),
                  ("feels_like", D), ("humidity", D), ("pressure", D), ("wind_speed", D),
                  ("wind_deg", D), ("wind_gust", D), ("clouds", D), ("visibility", D),
                  ("rain_1h", D), ("weather_main", S), ("weather_desc", S)]
TRAFFIC_FIELDS = [("point", S), ("timestamp", S), ("lat", D), ("lon", D),
                  ("current_speed", D), ("free_flow_speed", D), ("current_travel_time", L),
                  ("free_flow_travel_time", L), ("congestion_pct", D), ("confidence", D)]
UV_FIELDS = [("timestamp", S), ("lat", D), ("lon", D), ("uv", D), ("uv_max", D),
             ("uv_time", S), ("ozone", D), ("safe_exposure", L)]

# A feed record as it travels in a stream message (no landing time yet).
FEED_RECORDS = {
    "aqi": _struct(*AQI_FIELDS),
    "weather": _struct(*WEATHER_FIELDS),
    "traffic": _struct(*TRAFFIC_FIELDS),
    "uv": _struct(*UV_FIELDS),
}

# A feed record as landed in storage.
AQI_READINGS = _struct(*AQI_FIELDS, ("landed_at", TS))
WEATHER_READINGS = _struct(*WEATHER_FIELDS, ("landed_at", TS))
TRAFFIC_READINGS = _struct(*TRAFFIC_FIELDS, ("landed_at", TS))
UV_READINGS = _struct(*UV_FIELDS, ("landed_at", TS))

PAYLOADS = _struct(("site", S), ("feed", S), ("lat", D), ("lon", D), ("fetched_at", TS),
                   ("body", S))

FEED_MESSAGES = _struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
                        ("key", T.BinaryType()), ("value", T.BinaryType()))

AQI_HISTORY = _struct(("day", T.DateType()), ("station_name", S), ("pm10", D), ("so2", D),
                      ("co", D), ("o3", D), ("no2", D), ("max_index", D))

PREDICTION_LOG = _struct(("run_id", S), ("station", S), ("current_aqi", D),
                         ("ml_predicted_aqi", D), ("ml_category", S), ("lat", D), ("lon", D),
                         ("timestamp", S))

MODEL_METRICS = _struct(("mae", D), ("rmse", D), ("r2", D), ("training_samples", L),
                        ("test_samples", L), ("features", T.ArrayType(S)))
IMPORTANCES = T.ArrayType(_struct(("feature", S), ("importance", D)))
MODEL_METADATA = _struct(("timestamp", S), ("model_metrics", MODEL_METRICS),
                         ("feature_importance", IMPORTANCES), ("total_predictions", L))

SITE_ALIASES = _struct(("site", S), ("alias", S), ("valid_from", T.DateType()))

TABLES = {
    "sites": SITES,
    "site_aliases": SITE_ALIASES,
    "aqi_readings": AQI_READINGS,
    "weather_readings": WEATHER_READINGS,
    "traffic_readings": TRAFFIC_READINGS,
    "uv_readings": UV_READINGS,
    "payloads": PAYLOADS,
    "feed_messages": FEED_MESSAGES,
    "aqi_history": AQI_HISTORY,
    "prediction_log": PREDICTION_LOG,
    "model_metadata": MODEL_METADATA,
}

# Raw feed tables by feed name.
FEED_TABLES = {"aqi": "aqi_readings", "weather": "weather_readings",
               "traffic": "traffic_readings", "uv": "uv_readings"}
