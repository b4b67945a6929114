-- Calendar features of each distinct history day.
SELECT day, CAST(month(day) AS INTEGER) AS month, CAST(isodow(day) - 1 AS INTEGER) AS dayofweek, CAST(year(day) AS INTEGER) AS year, CAST(month(day) BETWEEN 6 AND 10 AS INTEGER) AS is_dry_season FROM (SELECT DISTINCT day FROM aqi_history)
