"""How the streaming jobs are started and waited for."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery


def limited(reader: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    """``reader`` taking at most so many new files into a micro-batch, or all that are there."""
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def with_trigger(writer: DataStreamWriter, drain: bool, interval: str) -> DataStreamWriter:
    """``availableNow`` (process what has arrived, then stop) or a fixed processing interval."""
    return writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """Wait for a draining query and re-raise its failure; otherwise return it running."""
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
