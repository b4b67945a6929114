"""Refresh on arrival: bring the processed tables up to date whenever new raw files land.

A file stream over the landed feeds hands each cycle only the new records.  The
cycle adds them to the sums per key that the cycle before stored, and derives the
processed tables from the result.  Its cost follows the new files and the number
of keys, not the number of readings or of earlier cycles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.operators import rollups
from airshed.plans import models, refresh
from airshed.session import checkpoint_root, path_exists, pin_utc
from airshed.sources import raw
from airshed.streaming.runner import start


def refresh_on_arrival(spark: SparkSession, landed_root: str, out_root: str, checkpoint: str,
                       trigger: str = "5 minutes", score: bool = True,
                       history_path: str | None = None, metadata_path: str | None = None,
                       model_dir: str | None = None, history_root: str | None = None):
    """Watch the feeds under ``landed_root`` and run a refresh cycle for each batch of new files.

    The cycle overwrites the processed tables under ``out_root`` and, with
    ``score``, appends a scoring run stamped with the cycle's start time (UTC, to
    the second).  It waits for the first AQI file.  ``history_root`` names the
    folder holding the ``sites`` and ``aqi_history`` tables used for model
    features and training.

    The sums lie in the stream's checkpoint folder, in two folders per feed that take
    turns.  A batch reads the one that the batch before wrote and replaces the other,
    so a retried batch counts no record twice; a new checkpoint starts over from all
    landed files.
    """
    checkpoint_root(spark)
    pin_utc(spark)

    def stored_sums(batch: DataFrame, batch_id: int, feed: str) -> DataFrame:
        store = f"{checkpoint.rstrip('/')}/rollups/{feed}"
        rows = batch.where(F.col("feed") == feed).select(*raw.feed_schema(feed).fieldNames())
        sums = refresh.rollup(feed, rows)
        if batch_id:
            earlier = spark.read.parquet(f"{store}/{(batch_id - 1) % 2}")
            sums = rollups.merged(earlier.unionByName(sums), *refresh.ROLLUPS[feed][2])
        sums.write.mode("overwrite").parquet(f"{store}/{batch_id % 2}")
        return spark.read.parquet(f"{store}/{batch_id % 2}")

    def cycle(batch: DataFrame, batch_id: int) -> None:
        rolled = {feed: stored_sums(batch, batch_id, feed) for feed in refresh.ROLLUPS}
        present = {feed: path_exists(spark, raw.feed_path(landed_root, feed)) for feed in rolled}
        if not present["aqi"]:
            return
        refresh.write_processed(refresh.processed_tables(rolled, present), out_root)
        if score:
            run_ts = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
            summary = spark.read.parquet(f"{out_root}/station_summary")
            models.score_stations_run(spark, history_root or landed_root, run_ts, model_dir,
                                      history_path, metadata_path, summary=summary)

    return start(raw.read_raw_stream(spark, landed_root).writeStream.foreachBatch(cycle), checkpoint, trigger)
