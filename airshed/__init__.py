"""airshed: Spark-native analytics for urban air-quality telemetry.

Raw feed readings (AQI, weather, traffic, UV), captured provider responses and
stream messages are turned into typed tables, per-site summaries, hourly
series, health bands, a rule-based next-hour forecast, random-forest AQI
estimates and dashboard-ready views.  Every operator is a function from
DataFrames to a DataFrame; jobs in ``airshed.plans`` and
``airshed.streaming`` compose them over a folder of tables.
"""

__version__ = "0.1.0"
