"""Streaming: exact wire parsing, resume from checkpoint, strict session gaps."""

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bondlens.plans import inspection, streams
from bondlens.plans.inspection_sql import PARSE_WIRES_SQL
from bondlens.schemas import BOND_PACKETS
from bondlens.sources.tables import read_table
from bondlens.plans.streams_sql import STREAM_PIECES_SQL
from bondlens.streaming.inspection import SessionInspection
from bondlens.streaming.pieces import PieceLog, piece_stretches, stream_pieces
from bondlens.streaming.sources import packet_stream
from bondlens.streaming.wires import stream_wires, write_files
from tests.compare import assert_same, duck


def test_stream_wires_equals_batch_parse(spark, sf01):
    assert_same(streams.stream_wires_query(spark, sf01), duck(sf01), PARSE_WIRES_SQL)


def test_restart_resumes_without_lost_or_repeated_rows(spark, sf01, tmp_path):
    packets = read_table(spark, sf01, "bond_packets")
    cut = packets.agg(F.expr("percentile_approx(unix_micros(__time), 0.5)")).first()[0]
    early = packets.where(F.unix_micros("__time") <= cut)
    late = packets.where(F.unix_micros("__time") > cut)
    feed, sink, ck = str(tmp_path / "feed"), str(tmp_path / "sink"), str(tmp_path / "ck")
    early.write.parquet(f"{feed}/a")
    stream = packet_stream(spark, feed, file_glob="*.parquet")
    reader = spark.readStream.schema(BOND_PACKETS).option("recursiveFileLookup", True)
    write_files(stream_wires(reader.parquet(feed)), sink, ck).awaitTermination()
    first = spark.read.parquet(sink).count()
    late.write.parquet(f"{feed}/b")
    write_files(stream_wires(reader.parquet(feed)), sink, ck).awaitTermination()
    both = spark.read.parquet(sink)
    expected = inspection.parse_wires_query(spark, sf01)
    assert 0 < first < both.count()
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert stream.isStreaming


def test_session_gap_is_strict(spark):
    base = dt.datetime(2026, 3, 2, 8, 0, 0)
    # Microseconds after base: exactly one gap later starts a session, a
    # microsecond less joins it.
    offsets = [0, 300_000_000, 599_999_999, 899_999_999]
    rows = [("S1", "M0", 7, base + dt.timedelta(microseconds=us), i + 1, 12)
            for i, us in enumerate(offsets)]
    wires = spark.createDataFrame(
        rows, "sim_id string, mc_id string, pieces_index long, dt timestamp, line_no int, check_port int")
    got = sorted((r.session_start, r.n_rows) for r in stream_pieces(wires).collect())
    assert got == [(base, 1), (base + dt.timedelta(seconds=300), 2),
                   (base + dt.timedelta(microseconds=899_999_999), 1)]


def test_streamed_pieces_equal_the_sessions_of_the_whole_table(spark, odd):
    assert_same(streams.stream_pieces_query(spark, odd), duck(odd), STREAM_PIECES_SQL)


def test_pieces_count_late_rows_in_any_batch(spark, tmp_path):
    """Invented wires in ten batches, a third of them hours late; a stuck counter, and a row that joins two sessions."""
    rng, base = random.Random(6), dt.datetime(2026, 3, 2, 8)
    rows = [(rng.choice(["S1", None]), "M", rng.choice([1, 1, 2, None]), base + dt.timedelta(seconds=rng.randrange(90_000)),
             rng.randrange(1, 9), rng.choice([8, None])) for _ in range(900)]
    rows.sort(key=lambda r: r[3] + dt.timedelta(hours=rng.choice([0, 0, 9])))
    schema = "sim_id string, mc_id string, pieces_index long, dt timestamp, line_no int, check_port int"

    def listed(name, batches):
        log, size = PieceLog(str(tmp_path / name)), -(-len(rows) // batches)
        for n in range(batches):
            batch = spark.createDataFrame(rows[n * size:(n + 1) * size], schema)
            log(batch, n)
            if n == batches // 2:
                log(batch, n)
        before = log.pieces(spark).count()
        log.finish(spark)
        return before, sorted(map(tuple, log.pieces(spark).collect()), key=str)

    open_before, ten = listed("ten", 10)
    want = sorted(map(tuple, stream_pieces(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert ten == listed("one", 1)[1] == want and 0 < open_before < len(want)
    assert sum(r[5] for r in ten) == len(rows)


def test_a_stuck_counter_sends_one_row_a_stretch(spark):
    """A million invented wires of one piece index."""
    wires = spark.range(1_000_000).selectExpr("'S' AS sim_id", "'M' AS mc_id", "7L AS pieces_index",
                                              "timestamp_millis(id) AS dt", "1 AS line_no", "1 AS check_port")
    assert piece_stretches(wires).count() == 4


def test_no_packets_no_pieces(spark, tmp_path):
    log = PieceLog(str(tmp_path / "log"))
    schema = "sim_id string, mc_id string, pieces_index long, dt timestamp, line_no int, check_port int"
    log(spark.createDataFrame([], schema), 0)
    log.finish(spark)
    assert log.pieces(spark).count() == 0


def _feed_files(spark, sf01, folder, parts):
    """The packet table cut by event time into ``parts`` files, plus an end-of-feed packet.

    The extra packet (invented, a day after the last real one) only moves the
    watermark past every real session.
    """
    from bondlens.schemas import SLOT_NAMES
    packets = read_table(spark, sf01, "bond_packets")
    lo, hi = packets.agg(F.min(F.unix_micros("__time")), F.max(F.unix_micros("__time"))).first()
    step = (hi - lo) // parts + 1
    for k in range(parts):
        part = packets.where((F.unix_micros("__time") >= lo + k * step)
                             & (F.unix_micros("__time") < lo + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/{k}")
    at = dt.datetime.fromtimestamp(hi / 1e6, dt.timezone.utc) + dt.timedelta(days=1)
    row = {n: None for n in BOND_PACKETS.fieldNames()}
    row.update({"SIMID": "end-of-feed", "MachineType": "end-of-feed", "__time": at,
                "receive_date": at.strftime("%Y-%m-%d"), "device_type": "WB", "ECount": 1,
                "Sendcount": 0, SLOT_NAMES[0]: "1,0,0,0,0"})
    spark.createDataFrame([tuple(row.values())], BOND_PACKETS).coalesce(1).write.parquet(f"{folder}/{parts}")


def test_sessions_spanning_batches_match_one_batch(spark, sf01, tmp_path):
    from bondlens.streaming.inspection import SessionInspection, start_inspection

    def run(name, max_files):
        feed = str(tmp_path / name / "feed")
        _feed_files(spark, sf01, feed, 4)
        stream = (spark.readStream.schema(BOND_PACKETS).option("recursiveFileLookup", True)
                  .option("maxFilesPerTrigger", max_files).parquet(feed))
        out = str(tmp_path / name / "out")
        handler = SessionInspection(
            lambda: (read_table(spark, sf01, "model_headers"), read_table(spark, sf01, "template_wires")),
            out, read_table(spark, sf01, "machine_status"))
        start_inspection(stream, handler, str(tmp_path / name / "ck")).awaitTermination()
        return spark.read.parquet(f"{out}/verdict_history").drop("batch_id")

    many = run("many", 1)
    one = run("one", 100)
    cols = one.columns
    a = sorted(map(tuple, many.select(*cols).collect()), key=str)
    b = sorted(map(tuple, one.select(*cols).collect()), key=str)
    assert a == b and len(a) > 0


def test_stored_packets_are_compressed_closely(spark, tmp_path):
    packets = [("M1", "A", dt.datetime(2026, 3, 1, 12, n), "2026-03-01", "WB", 1, n, *["1,0,0,0,0"] * 10)
               for n in range(5)]
    SessionInspection(None, str(tmp_path), None)(spark.createDataFrame(packets, BOND_PACKETS), 0)
    files = list((tmp_path / "landing").rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5
    assert {pq.read_metadata(file).row_group(0).column(0).compression for file in files} == {"ZSTD"}
