"""Readers and writers: declared schemas, table scans, landed raw folders and sinks."""
