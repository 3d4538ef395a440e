"""Running a streaming query from its checkpoint: over everything available, or continuously."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass
class StreamLocations:
    """Where a streaming job keeps its checkpoint and writes its output.

    Reusing the same locations resumes the job: the checkpoint records which
    input files were consumed and holds the running state.
    """

    checkpoint: str
    output: str


def run_available_now(writer: DataStreamWriter, locations: StreamLocations) -> None:
    """Process every input available now in micro-batches, then stop."""
    query = writer.option("checkpointLocation", locations.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def start_continuous(writer: DataStreamWriter, locations: StreamLocations, interval: str = "1 minute") -> StreamingQuery:
    """Start the query with a processing-time trigger and return it (stop it with ``query.stop()``).

    A later ``run_available_now`` or ``start_continuous`` with the same
    locations resumes from the checkpoint.
    """
    return writer.option("checkpointLocation", locations.checkpoint).trigger(processingTime=interval).start()
