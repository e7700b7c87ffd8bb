"""Packets to wire rows on a stream: stateless, so no row is ever dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondlens.operators import telemetry

# Late-data allowance of the feed: the overlap the batch runs re-read.
DEFAULT_DELAY = "15 minutes"


def stream_wires(packets: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Filter and parse each arriving packet; the watermark serves later stateful steps."""
    wires = telemetry.parse_wires(telemetry.unpivot_slots(telemetry.filter_packets(packets),
                                                          split_fields=True))
    return wires.withWatermark("dt", delay)


def write_files(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files; the checkpoint makes restarts exactly-once."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)
