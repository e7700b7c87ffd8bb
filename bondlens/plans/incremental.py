"""Scheduled incremental inspection runs, their backfill, and named queries.

One run: read the lookback slice, stop if packets or templates are missing,
inspect, then append new wires to the wire archive and new verdicts to the
verdict history, merge the status table, publish messages, and only then
store the new marks. Appends are replay-safe: verdicts already in the
history (by key) and wires already in the archive (as a multiset) are not
written again, so rerunning after a failed write stores no row twice, and message
queues leave out messages they hold. Status and the returned verdicts cover all of
the run's verdicts each time.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from bondlens.functions.times import from_micros, instant, ts_lit, utc_date, utc_text
from bondlens.operators import incremental as inc
from bondlens.operators import status as st
from bondlens.operators import telemetry, templates
from bondlens.plans import inspection
from bondlens.session import checkpoint_root, work_path
from bondlens.sinks.messages import write_messages
from bondlens.sinks.tables import append_table, path_exists, stored_append, write_version
from bondlens.sources.checks import EmptyInputError, require_rows
from bondlens.sources.tables import read_table

DEFAULT_NOW = "2026-03-16 00:00:00"
VERDICT_KEY = ["sim_id", "mc_id", "dt", "code"]
VERDICT_COLUMNS = ["sim_id", "mc_id", "dt", "code", "description", "program_name"]


@dataclass
class RunTargets:
    """Where one run writes: tables and message queues as folders of Parquet."""
    wire_archive: str
    verdict_history: str
    status: str
    status_messages: str
    verdict_messages: str
    marks: str

    @staticmethod
    def under(root: str) -> "RunTargets":
        r = root.rstrip("/")
        return RunTargets(f"{r}/wire_archive", f"{r}/verdict_history", f"{r}/status",
                          f"{r}/status_messages", f"{r}/verdict_messages", f"{r}/marks")


@dataclass
class RunResult:
    appended_verdicts: DataFrame
    appended_wires: DataFrame
    raw_mark: _dt.datetime | None
    result_mark: _dt.datetime | None
    status: DataFrame


def _recent(rows: DataFrame, path: str, mark) -> DataFrame | None:
    """Rows with ``dt`` after ``mark`` of a day-partitioned table with the columns of ``rows`` (pruned by day).

    The columns are given because a table to which only empty appends were made holds no file to tell them.
    """
    if not path_exists(rows.sparkSession, path):
        return None
    df = rows.sparkSession.read.schema(StructType([*rows.schema, StructField("day", DateType())])).parquet(path)
    if mark is not None:
        df = df.where((F.col("day") >= F.lit(instant(mark).date())) & (F.col("dt") > ts_lit(mark)))
    return df.drop("day")


def _child_values(spark: SparkSession, base: str, column: str) -> list[str]:
    """Values of a partition column from the folder names under ``base``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def latest_version(spark: SparkSession, base: str, column: str = "version") -> DataFrame | None:
    """The newest complete version folder of a versioned table, or None.

    Only the folder names are listed and only the newest folder is read, so
    the cost does not grow with the number of stored versions.
    """
    root = base.rstrip("/")
    versions = [v for v in _child_values(spark, root, column) if path_exists(spark, f"{root}/{column}={v}/_SUCCESS")]
    if not versions:
        return None
    return spark.read.parquet(f"{base.rstrip('/')}/{column}={max(versions)}")


def _version_name(now) -> str:
    """A name that sorts by run time, then by when it was made, so that a rerun adds a version."""
    made = _dt.datetime.now(_dt.timezone.utc)
    return f"{instant(now):%Y%m%dT%H%M%S%f}-{made:%Y%m%dT%H%M%S%f}"


def read_marks(spark: SparkSession, targets: RunTargets, initial: DataFrame | None):
    """Marks from the newest stored version, else from ``initial``."""
    stored = latest_version(spark, targets.marks)
    source = stored if stored is not None else initial
    if source is None:
        return None, None
    return inc.read_mark(source, inc.RAW_MARK), inc.read_mark(source, inc.RESULT_MARK)


def write_marks(spark: SparkSession, targets: RunTargets, now, raw, result) -> None:
    rows = [(inc.RAW_MARK, instant(raw)), (inc.RESULT_MARK, instant(result))]
    write_version(spark.createDataFrame(rows, "job_name string, pre_run_time timestamp"), targets.marks,
                  _version_name(now))


def queue_messages(status: DataFrame, verdicts: DataFrame, targets: RunTargets) -> None:
    """Store the messages of new verdicts and of the status rows they touched, each once.

    ``sinks.messages.deliver`` sends what these queues hold.
    """
    write_messages(st.status_messages(status, verdicts, keep=("dt",)), "message", targets.status_messages,
                   ["sim_id", "program_name"])
    write_messages(st.verdict_messages(verdicts), "message", targets.verdict_messages, VERDICT_KEY)


def unarchived_wires(wires: DataFrame, archived: DataFrame, now) -> DataFrame:
    """A run's wires less those in the archive, repeated wires counted, whenever these were loaded."""
    stamp = utc_text(ts_lit(now), "yyyy-MM-dd HH:mm:ss")
    return wires.drop("load_time").exceptAll(archived.select(*inc.ARCHIVE_COLUMNS)).withColumn("load_time", stamp)


def unstored_verdicts(verdicts: DataFrame, stored: DataFrame) -> DataFrame:
    """A run's verdicts whose key the history doesn't hold."""
    known = stored.select(F.struct(*VERDICT_KEY).alias("_known"))
    return verdicts.join(known, F.struct(*VERDICT_KEY).eqNullSafe(F.col("_known")), "left_anti")


def run_incremental(spark: SparkSession, packets: DataFrame, model_headers: DataFrame,
                    template_wires: DataFrame, initial_marks: DataFrame | None,
                    initial_status: DataFrame, now, targets: RunTargets,
                    until=None, state: RunResult | None = None) -> RunResult:
    """One scheduled run; see the module docstring. Marks are stored last.

    ``state``, the previous run's result in the same process, supplies marks
    and status without reading them back from storage.
    """
    checkpoint_root(spark)
    if state is not None:
        raw_mark, result_mark = state.raw_mark, state.result_mark
    else:
        raw_mark, result_mark = read_marks(spark, targets, initial_marks)
    sliced = inc.lookback_slice(packets, now, raw_mark, until=until)
    require_rows(sliced, "packets in the lookback slice")
    tset = templates.TemplateSet(template_wires, model_headers)
    if tset.rows == 0:
        raise EmptyInputError("no active templates: the run stops before writing anything")

    stages = inspection.inspection_stages(sliced, model_headers, template_wires, check_templates=False)
    # Materialise the run's rows in the shared checkpoint folder: every write below
    # and a retried task then see the same rows, even after the tables they are
    # checked against have grown.
    wires = inc.new_wires(stages.wires, raw_mark, now)
    verdicts = inc.new_verdicts(stages.verdicts, result_mark).checkpoint()

    # A run that failed half-way may have stored some of them. Only the appends leave
    # these out: status, messages and marks follow from all of the run's verdicts.
    archived = _recent(wires, targets.wire_archive, raw_mark)
    if archived is not None:
        wires = unarchived_wires(wires, archived, now)
    wires = wires.checkpoint()
    unstored = verdicts
    stored = _recent(verdicts, targets.verdict_history, result_mark)
    if stored is not None:
        unstored = unstored_verdicts(verdicts, stored).checkpoint()

    append_table(wires.withColumn("day", utc_date(F.col("dt"))), targets.wire_archive, partition_by=["day"])
    append_table(unstored.withColumn("day", utc_date(F.col("dt"))), targets.verdict_history,
                 partition_by=["day"])
    if state is not None:
        current = state.status
    else:
        current = latest_version(spark, targets.status)
        current = initial_status if current is None else current
    merged = st.upsert_status(current, verdicts).checkpoint()
    write_version(merged, targets.status, _version_name(now))
    queue_messages(merged, verdicts, targets)

    raw = from_micros(stages.wires.agg(F.unix_micros(F.max("dt"))).first()[0]) or raw_mark
    # Verdicts up to the mark were left out, so the run's own hold the latest.
    result = from_micros(verdicts.agg(F.unix_micros(F.max("dt"))).first()[0]) or result_mark
    write_marks(spark, targets, now, raw, result)
    return RunResult(verdicts, wires, raw, result, merged)


def _inputs(spark: SparkSession, base_dir: str):
    inputs = inspection.load_inputs(spark, base_dir)
    return inputs, read_table(spark, base_dir, "job_marks"), read_table(spark, base_dir, "machine_status")


def inspect_incremental_run_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Run once into a fresh folder under the checkpoint root; return the appended verdicts."""
    inputs, marks, status = _inputs(spark, base_dir)
    targets = RunTargets.under(work_path(spark, "incremental-run"))
    result = run_incremental(spark, inputs.packets, inputs.model_headers, inputs.template_wires,
                             marks, status, now, targets)
    return result.appended_verdicts


# Default backfill period and schedule.
BACKFILL_FIRST = "2026-03-09 00:00:00"
BACKFILL_LAST = "2026-03-09 06:00:00"
BACKFILL_STEP = _dt.timedelta(minutes=15)


def backfill_sequential(spark: SparkSession, packets: DataFrame, model_headers: DataFrame,
                        template_wires: DataFrame, initial_status: DataFrame, first, last,
                        step: _dt.timedelta, targets: RunTargets, output: str) -> DataFrame:
    """Replay scheduled runs one after another, exactly as the scheduler would.

    Each run sees packets up to its own time and the marks the previous run
    stored; every appended verdict goes to ``output`` with its run time.
    This is the reference behaviour of :func:`backfill`, which computes the
    same rows in one plan.
    """
    t = instant(first)
    end = instant(last)
    state = RunResult(None, None, None, None, initial_status)
    while t <= end:
        try:
            state = run_incremental(spark, packets, model_headers, template_wires, None,
                                    initial_status, t, targets, until=t, state=state)
        except EmptyInputError:
            t += step
            continue
        append_table(state.appended_verdicts.withColumn("run_time", ts_lit(t)), output)
        t += step
    if not path_exists(spark, output):
        return spark.createDataFrame([], inspection_verdict_schema().add("run_time", "timestamp"))
    return spark.read.parquet(output)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def backfill(spark: SparkSession, packets: DataFrame, model_headers: DataFrame,
             template_wires: DataFrame, initial_status: DataFrame, first, last,
             step: _dt.timedelta, targets: RunTargets, lag: _dt.timedelta = inc.DEFAULT_LAG,
             cap: _dt.timedelta = inc.DEFAULT_CAP) -> DataFrame:
    """All scheduled runs from ``first`` to ``last`` (marks start empty) as one plan.

    Run k at ``t_k`` reads the packets in ``(start_k, t_k]``. Its raw mark is
    the latest wire time of that slice, which is the latest wire time in
    ``(t_(k-1), t_k]`` when that step holds wires and the previous mark
    otherwise, so all raw marks follow from one aggregate per step. Each
    packet then joins the few runs whose slice holds it (by candidate run
    number, an equi-join), and one inspection runs with the run time leading
    every key. Result marks follow from the latest verdict time per run. The
    wire archive, verdict history, status and messages are written once; the
    appended verdicts are returned with their run time.
    """
    checkpoint_root(spark)
    t0, end = instant(first), instant(last)
    n_runs = int((end - t0) / step) + 1
    times = [t0 + k * step for k in range(n_runs)]
    step_us = int(step / _dt.timedelta(microseconds=1))
    accepted = telemetry.filter_packets(packets.where(
        (F.col("__time") > ts_lit(t0 - cap)) & (F.col("__time") <= ts_lit(end))))

    def run_no(ts: Column) -> Column:
        return F.greatest(F.lit(0), F.ceil((_micros(ts) - F.lit(int(t0.timestamp() * 1e6))) / step_us))

    wires = telemetry.parse_wires(telemetry.unpivot_slots(accepted, split_fields=True))
    per_step = {r[0]: r[1] for r in wires.groupBy(run_no(F.col("dt")).alias("k"))
                .agg(F.unix_micros(F.max("dt"))).collect()}
    raw_before, starts, raw = [], [], None
    for k, t in enumerate(times):
        raw_before.append(raw)
        starts.append(inc.slice_start(t, raw, lag, cap))
        if per_step.get(k) is not None:
            raw = from_micros(per_step[k])

    runs = spark.createDataFrame(
        [(k, t, s, rb) for k, (t, s, rb) in enumerate(zip(times, starts, raw_before))],
        "k int, run_time timestamp, start timestamp, raw_before timestamp")
    runs = templates.bounded_broadcast(runs, known_rows=n_runs)
    reach = int(cap / step) + 1
    candidates = accepted.withColumn(
        "k", F.explode(F.sequence(run_no(F.col("__time")).cast("int"),
                                  (run_no(F.col("__time")) + reach).cast("int"))))
    in_runs = candidates.join(runs, "k").where(
        (F.col("__time") > F.col("start")) & (F.col("__time") <= F.col("run_time")))

    stages = inspection.inspection_stages(in_runs.drop("k", "start", "raw_before"), model_headers,
                                          template_wires, scope=("run_time",))
    all_verdicts = stages.verdicts.checkpoint()
    latest = {from_micros(r[0]): r[1] for r in all_verdicts.groupBy(F.unix_micros("run_time"))
              .agg(F.unix_micros(F.max("dt"))).collect()}
    result_before, result = [], None
    for t in times:
        result_before.append(result)
        if latest.get(t) is not None:
            result = from_micros(latest[t])
    marks = spark.createDataFrame(list(zip(times, result_before)),
                                  "run_time timestamp, result_before timestamp")
    appended = all_verdicts.join(templates.bounded_broadcast(marks, known_rows=n_runs), "run_time").where(
        F.col("result_before").isNull() | (F.col("dt") > F.col("result_before")))
    appended = appended.select(*VERDICT_COLUMNS, "run_time").checkpoint()

    new_wires = stages.wires.join(runs.select("run_time", "raw_before"), "run_time").where(
        F.col("raw_before").isNull() | (F.col("dt") > F.col("raw_before")))
    archive = new_wires.select(*inc.ARCHIVE_COLUMNS, F.date_format(
        F.to_utc_timestamp(F.col("run_time"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss").alias("load_time"))
    append_table(archive.withColumn("day", utc_date(F.col("dt"))), targets.wire_archive, partition_by=["day"])
    append_table(appended.withColumn("day", utc_date(F.col("dt"))), targets.verdict_history,
                 partition_by=["day"])
    history = appended.drop("run_time")
    merged = st.upsert_status(initial_status, history).checkpoint()
    write_version(merged, targets.status, _version_name(end))
    queue_messages(merged, history, targets)
    write_marks(spark, targets, end, raw, result)
    return appended


def inspection_verdict_schema():
    from bondlens.schemas import VERDICTS
    from pyspark.sql.types import StructType
    return StructType(list(VERDICTS.fields))


def inspect_backfill_query(spark: SparkSession, base_dir: str, first=BACKFILL_FIRST,
                           last=BACKFILL_LAST, step: _dt.timedelta = BACKFILL_STEP) -> DataFrame:
    """Scheduled runs replayed over a past period; every appended verdict with its run time."""
    inputs, _, status = _inputs(spark, base_dir)
    root = work_path(spark, "backfill")
    return backfill(spark, inputs.packets, inputs.model_headers, inputs.template_wires, status,
                    first, last, step, RunTargets.under(root))


def _default_marks(spark: SparkSession, base_dir: str):
    marks = read_table(spark, base_dir, "job_marks")
    return inc.read_mark(marks, inc.RAW_MARK), inc.read_mark(marks, inc.RESULT_MARK)


def lookback_slice_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Accepted packets the next scheduled run reads."""
    raw, _ = _default_marks(spark, base_dir)
    return inc.lookback_slice(read_table(spark, base_dir, "bond_packets"), now, raw)


def high_water_mark_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest packet time cut to seconds, or the stored mark."""
    raw, _ = _default_marks(spark, base_dir)
    accepted = telemetry.filter_packets(read_table(spark, base_dir, "bond_packets"))
    return inc.high_water_mark(accepted, fallback=raw)


def _slice_stages(spark: SparkSession, base_dir: str, now=DEFAULT_NOW):
    raw, result = _default_marks(spark, base_dir)
    inputs = inspection.load_inputs(spark, base_dir)
    sliced = inc.lookback_slice(inputs.packets, now, raw)
    return inspection.inspection_stages(sliced, inputs.model_headers, inputs.template_wires), raw, result


def new_wire_archive_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Wires of the run newer than the raw mark, appended to a wire archive with the load time."""
    raw, _ = _default_marks(spark, base_dir)
    sliced = inc.lookback_slice(read_table(spark, base_dir, "bond_packets"), now, raw)
    wires = telemetry.parse_wires(telemetry.unpivot_slots(sliced, split_fields=True))
    return stored_append(inc.new_wires(wires, raw, now), work_path(spark, "wire-archive"))


def new_verdicts_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Verdicts of the run newer than the result mark, appended to a verdict history."""
    stages, _, result = _slice_stages(spark, base_dir, now)
    return stored_append(inc.new_verdicts(stages.verdicts, result), work_path(spark, "verdict-history"))


def status_upsert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status table merged with all verdicts, written as a new version."""
    verdicts = inspection.inspect_pieces_query(spark, base_dir)
    merged = st.upsert_status(read_table(spark, base_dir, "machine_status"), verdicts)
    return spark.read.parquet(write_version(merged, work_path(spark, "machine-status"), "merged"))


def publish_status_messages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-value messages for status rows that received a verdict, added to a message queue."""
    verdicts = inspection.inspect_pieces_query(spark, base_dir).checkpoint()
    merged = st.upsert_status(read_table(spark, base_dir, "machine_status"), verdicts)
    messages = st.status_messages(merged, verdicts, keep=("dt",)).checkpoint()
    write_messages(messages, "message", work_path(spark, "status-messages"), ["sim_id", "program_name"])
    return messages.drop("dt")


def publish_verdict_messages_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """One JSON message per new verdict of the run, added to a message queue."""
    messages = st.verdict_messages(new_verdicts_query(spark, base_dir, now))
    write_messages(messages, "message", work_path(spark, "verdict-messages"), VERDICT_KEY)
    return messages


def input_presence_check_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Row counts of the run's packet slice and of the active templates."""
    sliced = lookback_slice_query(spark, base_dir, now)
    tpl = inspection.active_templates_query(spark, base_dir)
    counts = sliced.select(F.lit("packets").alias("input"), F.lit(1).alias("_one")).unionByName(
        tpl.select(F.lit("templates").alias("input"), F.lit(1).alias("_one")))
    names = spark.createDataFrame([("packets",), ("templates",)], "input string")
    totals = names.join(counts.groupBy("input").agg(F.count("_one").alias("rows")), "input", "left")
    totals = totals.select("input", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return totals.withColumn("ok", F.col("rows") > 0)
