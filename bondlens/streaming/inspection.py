"""Continuous inspection: pieces inspected once their sessions close.

Every micro-batch of raw packets is handled by :class:`SessionInspection`:

1. accepted packets land in a table partitioned by event day (the batch id
   names the files, so a replayed batch rewrites its own files);
2. open sessions are kept as intervals ``[start, last]`` per machine and piece
   index in a small versioned state table; the batch's packet times are merged
   into them (a time joins a session when it lies less than the gap from it),
   so state holds one row per open session however many packets it has;
3. once the watermark (latest event time less the delay) passes a session's
   last time plus the gap, the session is closed: its packets are read back
   from the landing table by key and time range and inspected with the batch
   plan, with ``session_start`` leading every piece key;
4. verdicts, status and messages are written under the batch id with
   overwrite, so a replayed batch replaces its output.

A packet older than the watermark when it arrives is late and is not landed,
as in Spark's own stateful operators. A machine whose piece index never
changes only makes its session's interval longer; its packets stay on disk
and reach the inspection's two-phase aggregates when the session closes.
Templates are read afresh for every batch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlens.functions.times import from_micros, ts_lit, utc_date
from bondlens.operators import status as st
from bondlens.operators import telemetry
from bondlens.plans import inspection
from bondlens.session import checkpoint_root
from bondlens.streaming.pieces import DEFAULT_GAP

SCOPE = ("session_start",)
SESSION_KEY = ["SIMID", "Sendcount"]
DEFAULT_DELAY = _dt.timedelta(minutes=15)


def merge_intervals(intervals: DataFrame, gap: _dt.timedelta) -> DataFrame:
    """Merge ``[start, last]`` intervals per key whose distance is below ``gap``.

    Intervals sorted by start join the running session while their start is
    less than ``gap`` after the largest ``last`` seen so far in it.
    """
    gap_us = gap // _dt.timedelta(microseconds=1)
    w = Window.partitionBy(*SESSION_KEY).orderBy("start", "last")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.unix_micros("last")).over(before)
    flagged = intervals.withColumn(
        "_new", F.when(reach.isNull() | (F.unix_micros("start") - reach >= gap_us), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SESSION_KEY, "_sid").agg(F.min("start").alias("start"),
                                                       F.max("last").alias("last")).drop("_sid")


def packet_intervals(packets: DataFrame, gap: _dt.timedelta) -> DataFrame:
    """Packet times per key as ``[start, last]`` intervals, one for each stretch of ``gap``.

    Times in one stretch lie less than ``gap`` apart and so belong to one session. This is
    combined before the shuffle, so a busy key sends few rows to the merge.
    """
    micros = F.unix_micros("__time")
    stretch = micros - F.pmod(micros, F.lit(gap // _dt.timedelta(microseconds=1)))
    return packets.groupBy(*SESSION_KEY, stretch.alias("_stretch")).agg(
        F.min("__time").alias("start"), F.max("__time").alias("last")).drop("_stretch")


def inspect_packets(packets: DataFrame, model_headers: DataFrame, template_wires: DataFrame) -> DataFrame:
    """Verdicts of session-tagged packets, with ``session_start`` first."""
    stages = inspection.inspection_stages(packets, model_headers, template_wires, scope=SCOPE)
    return stages.verdicts


class SessionInspection:
    """``foreachBatch`` handler over raw packets; see the module docstring.

    ``load_templates`` returns ``(model_headers, template_wires)``; ``output``
    is the folder of landing, state, history, status and messages;
    ``status_seed`` is the status table to start from.
    """

    def __init__(self, load_templates: Callable[[], tuple[DataFrame, DataFrame]], output: str,
                 status_seed: DataFrame, gap: _dt.timedelta = DEFAULT_GAP,
                 delay: _dt.timedelta = DEFAULT_DELAY):
        self.load_templates = load_templates
        self.output = output.rstrip("/")
        self.status_seed = status_seed
        self.gap = gap
        self.delay = delay

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _previous(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """The newest version of a state table written by an earlier batch."""
        from bondlens.plans.incremental import _child_values
        earlier = [int(b) for b in _child_values(spark, self._path(name), "batch") if int(b) < batch_id]
        if not earlier:
            return None
        return spark.read.parquet(f"{self._path(name)}/batch={max(earlier)}").drop("batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        progress = self._previous(spark, "progress", batch_id)
        latest = None if progress is None else from_micros(progress.select(F.unix_micros("latest")).first()[0])
        watermark = None if latest is None else latest - self.delay
        accepted = telemetry.filter_packets(batch)
        if watermark is not None:
            # Pieces of these packets were inspected without them; they are kept for a look by hand.
            accepted.where(F.col("__time") < ts_lit(watermark)).write.mode("overwrite").parquet(
                f"{self._path('late')}/batch={batch_id}")
            accepted = accepted.where(F.col("__time") >= ts_lit(watermark))
        accepted.withColumn("day", utc_date(F.col("__time"))).withColumn("batch", F.lit(batch_id)) \
            .write.mode("overwrite").partitionBy("day", "batch").option("compression", "zstd").option(
                "partitionOverwriteMode", "dynamic").parquet(self._path("landing"))
        # Read back from there, so that packets are stored only once.
        times = accepted.select(*SESSION_KEY, "__time", F.lit(batch_id).alias("batch"))
        accepted = spark.read.schema(times.schema).parquet(self._path("landing")).where(F.col("batch") == batch_id)

        new_latest = from_micros(accepted.agg(F.unix_micros(F.max("__time"))).first()[0])
        if new_latest is not None and (latest is None or new_latest > latest):
            latest = new_latest
        watermark = None if latest is None else latest - self.delay

        points = packet_intervals(accepted, self.gap)
        open_sessions = self._previous(spark, "sessions", batch_id)
        intervals = points if open_sessions is None else open_sessions.unionByName(points)
        sessions = merge_intervals(intervals, self.gap).checkpoint()
        if watermark is None:
            closed_cond = F.lit(False)
        else:
            closed_cond = (F.unix_micros("last") + self.gap // _dt.timedelta(microseconds=1)
                           <= F.unix_micros(ts_lit(watermark)))
        sessions.where(~closed_cond).withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{self._path('sessions')}/batch={batch_id}")
        spark.createDataFrame([(batch_id, latest)], "batch long, latest timestamp").drop("batch") \
            .write.mode("overwrite").parquet(f"{self._path('progress')}/batch={batch_id}")

        closed = sessions.where(closed_cond)
        if closed.isEmpty():
            return
        self._inspect(spark, closed, batch_id)

    def _inspect(self, spark: SparkSession, closed: DataFrame, batch_id: int) -> None:
        bounds = [from_micros(m) for m in closed.agg(
            F.unix_micros(F.min("start")), F.unix_micros(F.max("last"))).first()]
        landing = spark.read.parquet(self._path("landing")).where(
            F.col("day").between(F.lit(bounds[0].date()), F.lit(bounds[1].date()))
            & (F.col("batch") <= batch_id))
        cond = ((landing["SIMID"].eqNullSafe(closed["SIMID"]))
                & (landing["Sendcount"].eqNullSafe(closed["Sendcount"]))
                & landing["__time"].between(closed["start"], closed["last"]))
        packets = landing.join(closed, cond, "inner").select(
            closed["start"].alias("session_start"), *[landing[c] for c in telemetry_columns()])
        headers, wires = self.load_templates()
        verdicts = inspect_packets(packets, headers, wires).checkpoint()
        tag = f"batch_id={batch_id:012d}"
        verdicts.write.mode("overwrite").parquet(f"{self._path('verdict_history')}/{tag}")
        plain = verdicts.drop(*SCOPE)
        from bondlens.plans.incremental import latest_version
        current = latest_version(spark, self._path("status"))
        current = self.status_seed if current is None else current
        merged = st.upsert_status(current, plain).checkpoint()
        merged.write.mode("overwrite").parquet(f"{self._path('status')}/version={batch_id:012d}")
        st.status_messages(merged, plain).select("message").where("message is not null").write.mode("overwrite").text(
            f"{self._path('status_messages')}/{tag}")
        st.verdict_messages(plain).select("message").write.mode("overwrite").text(
            f"{self._path('verdict_messages')}/{tag}")


def telemetry_columns() -> list[str]:
    from bondlens.schemas import BOND_PACKETS
    return BOND_PACKETS.fieldNames()


def start_inspection(packets: DataFrame, handler: SessionInspection, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` over a raw packet stream; the checkpoint tracks the files read."""
    writer = packets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
