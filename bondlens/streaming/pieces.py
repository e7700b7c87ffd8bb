"""Assembling streamed rows into pieces by event-time sessions.

A piece is the run of rows of one key whose times are less than ``gap``
apart; a later reuse of the same index starts a new session. Spark's session
windows merge a row that falls exactly ``gap`` after the last one, so the
window gap is one microsecond shorter, which makes the separation strict;
the reported end adds that microsecond back.

``stream_pieces`` keeps sessions in Spark's state and leaves out rows later than the
watermark. ``PieceLog`` keeps them in tables, counts late rows as well and corrects
what it had listed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlens.functions.times import from_micros, ts_lit
from bondlens.operators.pieces import PIECE_KEY, piece_key
from bondlens.session import checkpoint_root
from bondlens.sinks.tables import path_exists

DEFAULT_GAP = _dt.timedelta(minutes=5)
DEFAULT_DELAY = _dt.timedelta(minutes=15)
PIECE_SESSIONS = ("sim_id string, mc_id string, pieces_index long, session_start timestamp, session_end timestamp, "
                  "n_rows long, check_port int, n_lines long")


def _session(column: str, gap: _dt.timedelta) -> Column:
    strict = gap // _dt.timedelta(microseconds=1) - 1
    return F.session_window(F.col(column), f"{strict} microseconds")


def stream_pieces(wires: DataFrame, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per closed session of (sim_id, mc_id, pieces_index).

    Emitted once the watermark passes the session's end. ``n_lines`` counts
    distinct wire numbers with a set, since distinct aggregates are not
    available on streams; a session is one piece, so the set stays small.
    """
    g = wires.groupBy("sim_id", "mc_id", "pieces_index", _session("dt", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("check_port").alias("check_port"),
        F.size(F.collect_set("line_no")).cast("long").alias("n_lines"))
    return g.select("sim_id", "mc_id", "pieces_index", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + F.expr("INTERVAL 1 microsecond")).alias("session_end"),
                    "n_rows", "check_port", "n_lines")


def piece_stretches(wires: DataFrame, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Wires added up for each piece index and stretch of ``gap``: parts of sessions.

    Rows of one stretch lie less than ``gap`` apart and so belong to one session. They are added
    up before the shuffle, so a piece counter that is stuck sends few rows.
    """
    micros = F.unix_micros("dt")
    stretch = micros - F.pmod(micros, F.lit(gap // _dt.timedelta(microseconds=1)))
    return wires.groupBy(piece_key().alias(PIECE_KEY), stretch.alias("stretch")).agg(
        F.min("dt").alias("first"), F.max("dt").alias("last"), F.count(F.lit(1)).alias("n_rows"),
        F.max("check_port").alias("check_port"), F.collect_set("line_no").alias("lines"))


def assemble_pieces(stretches: DataFrame, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Sessions of every piece index, from stretches that arrived in any order and number."""
    def lines():
        return F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")

    def totals():
        return [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"),
                F.max("check_port").alias("check_port"), lines()]

    whole = stretches.groupBy(PIECE_KEY, "stretch").agg(*totals())
    by_time = Window.partitionBy(PIECE_KEY).orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.when(pause < gap // _dt.timedelta(microseconds=1), 0).otherwise(1)
    sessions = (whole.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
                .groupBy(PIECE_KEY, "session").agg(*totals()))
    return sessions.select(
        f"{PIECE_KEY}.*", F.col("first").alias("session_start"),
        (F.col("last") + F.make_dt_interval(secs=F.lit(gap.total_seconds()))).alias("session_end"),
        "n_rows", "check_port", F.size("lines").cast("long").alias("n_lines"))


class PieceLog:
    """``foreachBatch`` handler over streamed wires that counts every row, however late it arrives.

    Each batch stores its stretches and then lists, for the piece indexes it touched and those
    still open, all sessions that the watermark (latest time less ``delay``) has passed. A
    later list of a piece index replaces the earlier one: a late row corrects its session, or joins
    two. All files carry the batch id and are overwritten when a batch is repeated. A batch reads the
    stretches stored so far, about one row a piece.
    """

    def __init__(self, output: str, gap: _dt.timedelta = DEFAULT_GAP, delay: _dt.timedelta = DEFAULT_DELAY):
        self.output, self.gap, self.delay = output.rstrip("/"), gap, delay

    def _read(self, spark: SparkSession, name: str) -> DataFrame | None:
        path = f"{self.output}/{name}"
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.output}/{name}/batch={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(piece_stretches(batch, self.gap), "stretches", batch_id)
        self._list(batch.sparkSession, batch_id, ended=False)

    def _list(self, spark: SparkSession, batch_id: int, ended: bool) -> None:
        stored = self._read(spark, "stretches").where(F.col("batch") <= batch_id)
        keys = stored.where(F.col("batch") == batch_id).select(PIECE_KEY)
        still_open = self._read(spark, "open")
        if still_open is not None:
            keys = keys.union(still_open.where(F.col("batch") == batch_id - 1).select(PIECE_KEY))
        pieces = assemble_pieces(stored.join(keys.distinct(), PIECE_KEY, "left_semi"), self.gap)
        if ended:
            self._write(pieces, "pieces", batch_id)
            return
        checkpoint_root(spark)
        pieces = pieces.checkpoint()
        latest = from_micros(stored.agg(F.unix_micros(F.max("last"))).first()[0])
        closed = F.col("session_end") <= ts_lit(latest and latest - self.delay)
        self._write(pieces.where(closed), "pieces", batch_id)
        self._write(pieces.where(~closed).select(piece_key().alias(PIECE_KEY)).distinct(), "open", batch_id)

    def finish(self, spark: SparkSession) -> None:
        """List the sessions still open too, when the feed has ended. Should it go on, they are corrected."""
        stored = self._read(spark, "stretches")
        last = None if stored is None else stored.agg(F.max("batch")).first()[0]
        if last is not None:
            self._list(spark, last, ended=True)

    def pieces(self, spark: SparkSession) -> DataFrame:
        """The newest list of every piece index."""
        listed = self._read(spark, "pieces")
        if listed is None:
            return spark.createDataFrame([], PIECE_SESSIONS)
        newest = F.max("batch").over(Window.partitionBy(piece_key()))
        return listed.withColumn("_newest", newest).where("batch = _newest").drop("batch", "_newest")


def start_pieces(wires: DataFrame, log: PieceLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Feed a wire stream to ``log``; the checkpoint lets a restart go on with the first batch not finished."""
    writer = wires.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
