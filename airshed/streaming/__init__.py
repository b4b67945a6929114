"""Structured Streaming jobs: landing feed messages and keeping summaries current.

Each job reads a stream (Kafka, or a folder of landed files), keeps per-key
aggregation state in its checkpoint and writes through ``foreachBatch`` with
an idempotent overwrite or merge, so a stop and restart neither loses nor
double-counts rows.  ``trigger="available_now"`` processes what is there
and stops; a processing-time trigger keeps running.
"""
