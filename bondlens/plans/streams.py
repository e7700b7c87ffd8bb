"""Streaming queries over a folder of tables, run to completion on what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlens.session import checkpoint_root, work_path
from bondlens.streaming.pieces import PieceLog, start_pieces
from bondlens.streaming.sources import packet_stream
from bondlens.streaming.wires import stream_wires, write_files


def stream_wires_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the packet table as a stream into files, then read what the stream wrote."""
    checkpoint_root(spark)
    root = work_path(spark, "stream-wires")
    # A stream takes a single file only from a pattern; this one fits the table as a file and as a folder.
    packets = packet_stream(spark, f"{base_dir.rstrip('/')}/bond_packets.parque[t]")
    write_files(stream_wires(packets), f"{root}/wires", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/wires")


def stream_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire sessions per machine, model and piece index, streamed to the table's end with every row counted."""
    checkpoint_root(spark)
    root = work_path(spark, "stream-pieces")
    packets, log = packet_stream(spark, f"{base_dir.rstrip('/')}/bond_packets.parque[t]"), PieceLog(f"{root}/log")
    start_pieces(stream_wires(packets), log, f"{root}/checkpoint").awaitTermination()
    log.finish(spark)
    return log.pieces(spark)
