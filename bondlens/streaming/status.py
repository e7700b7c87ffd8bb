"""Current status per machine from a stream of verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.operators.status import STATUS_KEY


def stream_machine_status(verdicts: DataFrame) -> DataFrame:
    """Running latest verdict per (sim_id, program_name): latest dt, then code, then text.

    A stateful aggregate with one small state row per key; run it in update
    mode and merge each batch's changed keys into the status table.
    """
    best = verdicts.groupBy(*STATUS_KEY).agg(F.max(F.struct("dt", "code", "description")).alias("_b"))
    return best.select(*STATUS_KEY, "_b.dt", "_b.code", "_b.description")
