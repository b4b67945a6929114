"""Clean landing and sensor alerts on small message streams made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from airshed.sources import raw, schemas
from airshed.streaming import clean_landing, outages

START = dt.datetime(2026, 3, 1)


def _sent(spark, rows):
    """Messages of (topic, hours after the start, value)."""
    return spark.createDataFrame(
        [(topic, 0, i, START + dt.timedelta(hours=hours), None, bytearray(value)) for i, (topic, hours, value) in enumerate(rows)],
        schemas.FEED_MESSAGES)


def _in_batches(spark, df, folder, cuts, job):
    """Deliver messages up to each cut and run the job again from its checkpoint after each."""
    for low, high in zip([-1, *cuts], [*cuts, 10**6]):
        df.where(F.col("offset").between(low + 1, high)).coalesce(1).write.mode("append").parquet(folder)
        job(spark.readStream.schema(schemas.FEED_MESSAGES).parquet(folder))


def test_records_land_once_by_their_own_hour(spark, scratch_dir):
    record = b'{"station":"s","timestamp":"2026-02-27T23:10:00","aqi":50}'
    rows = [("env-aqi-raw", 0, record), ("env-aqi-raw", 1, record), ("env-weather-raw", 1, record), ("env-aqi-raw", 2, b"oops"),
            ("env-aqi-raw", 3, b'{"station":"s","timestamp":"junk"}'), ("env-aqi-raw", 90, record), ("env-aqi-raw", 91, b"oops"),
            ("other", 92, record), ("env-aqi-raw", 93, b'{"a":1}],"b":[2')]
    for cuts in ([3], [0, 1, 6]):
        folder = f"{scratch_dir}/{len(cuts)}"
        _in_batches(spark, _sent(spark, rows), f"{folder}/sent", cuts, lambda stream: clean_landing.land_clean_messages(stream, folder))
        account = {tuple(r) for r in clean_landing.landing_account(spark, folder).collect()}
        assert account == {("aqi", "2026-02-27 23:00", 1, 2, 0), ("aqi", None, 1, 0, 3), ("weather", "2026-02-27 23:00", 1, 0, 0)}
        aside = {(r.offset, bytes(r.value)) for r in spark.read.parquet(f"{folder}/unusable").collect()}
        assert aside == {(3, b"oops"), (6, b"oops"), (8, b'{"a":1}],"b":[2')}
        assert raw.read_raw(spark, f"{folder}/raw", "aqi").count() == 2


def test_alerts_do_not_depend_on_batches(spark, scratch_dir):
    draw, rows, hours = random.Random(1), [], 0.0
    for i in range(60):
        hours += draw.choice([0.5, 3, 3, 30])
        name = draw.choice(["a", "b"])
        rows.append(("env-aqi-raw", hours, b'{"station":"%s","aqi":%d}' % (name.encode(), i)))
        if i % 7 == 0:   # a repeat of an old record clears nothing
            rows.append(("env-aqi-raw", hours + 0.1, rows[0][2]))
    rows.append(("env-uv-raw", 1, b'{"uv":1}'))
    rows.append(("other", hours + 200, b"x"))
    want, arrived = set(), {"a": [], "b": [], None: [1]}
    for value in dict.fromkeys(v for topic, _, v in rows if topic == "env-aqi-raw"):
        arrived[chr(value[12])].append(min(h for _, h, v in rows if v == value))
    for site, times in arrived.items():
        for seen, back in zip(sorted(times), [*sorted(times)[1:], None]):
            if (hours + 200 if back is None else back) - seen > 24:
                want.add((site, *(START + dt.timedelta(hours=h) if h is not None else None for h in (seen, seen + 24, back))))
    for cuts in ([], [5, 20, 21, 50]):
        folder = f"{scratch_dir}/{len(cuts)}"
        _in_batches(spark, _sent(spark, rows), f"{folder}/sent", cuts, lambda stream: outages.watch_sensors(stream, folder))
        got = {tuple(r)[1:] for r in outages.sensor_outages(spark, folder).collect()}
        assert got == want and len(want) > 5
        raised = [(r.site, r.last_seen) for r in spark.read.parquet(f"{folder}/raised").collect()]
        assert len(raised) == len(set(raised)) and {w[:2] for w in want} <= set(raised)
    assert outages.sensor_outages(spark, f"{scratch_dir}/none").count() == 0
