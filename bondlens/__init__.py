"""bondlens: wire-bond inspection and factory table jobs on Spark.

The library turns bonding-machine telemetry into per-wire geometry, compares
every piece with its product template and reports qualified, misplaced,
missing and extra wires. Around that it carries the table work of a factory
data team: bill-of-materials extracts, a weekly statistics load, equipment
snapshots, database and file readers and writers, and streaming variants of
the inspection.

Every transformation is a function ``DataFrame -> DataFrame`` built from
Spark's built-in expressions, so Catalyst plans it and the work stays on the
executors. I/O sits at the edges in ``sources`` and ``sinks``.
"""

__all__ = ["schemas", "session"]
