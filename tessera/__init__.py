"""Warehouse-loading and event-stream jobs on plain Spark and Parquet.

Subpackages: ``sources`` (readers, sinks, versioned table store),
``functions`` (column functions and JSON codecs), ``operators`` (reusable
DataFrame operators), ``plans`` (end-to-end batch jobs) and ``streaming``
(Structured Streaming jobs).
"""
