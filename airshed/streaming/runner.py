"""Starting a streaming write with a trigger and waiting for it where asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(writer, checkpoint: str, trigger: str = "available_now", wait: bool = True,
          name: str | None = None, state_partitions: int | None = None,
          spark: SparkSession | None = None) -> StreamingQuery:
    """Start ``writer`` (a DataStreamWriter) with its checkpoint.

    ``trigger`` is ``"available_now"`` (drain what is there in as many batches
    as the source limits allow, then stop) or an interval such as ``"1 minute"``.
    ``state_partitions`` sets how many partitions hold the aggregation state
    when the query first starts (later restarts keep the checkpoint's
    number); keyed by station, corridor or hour, the state is small, and a
    stream's micro-batches get no adaptive coalescing.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    if state_partitions and spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.start()
    if wait and trigger == "available_now":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def overwrite_each_batch(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function replacing the table at ``path`` with the batch.

    With complete output mode every batch carries the whole result, so
    replaying a batch after a failure rewrites the same table.  The result
    holds one row per key (station, corridor or the single UV row).  Only these
    rows are shuffled into one file; the state keeps all of its partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").format(fmt).save(path)
    return write
