"""Details of single queries on rows that the tests build."""

import datetime as dt

from bondlens.operators.equipment import normalise_timestamps
from bondlens.operators.reports import duplicate_packet_report, models_per_piece_approx
from bondlens.operators.weekly import weekly_payload_rows
from bondlens.plans.streams import stream_wires_query
from bondlens.schemas import BOND_PACKETS
from bondlens.sources.files import read_csv
from bondlens.sources.tables import read_table


def test_an_empty_model_counts_as_a_model(spark):
    wires = spark.createDataFrame([("m", 1, ""), ("m", 1, "a"), ("m", 2, ""), ("m", 3, None)],
                                  "sim_id string, pieces_index long, sub_mc_id string")
    assert {r[1]: r[2] for r in models_per_piece_approx(wires).collect()} == {1: 2, 2: 1, 3: 0}


def test_text_after_the_array_is_not_a_payload(spark):
    row = '[{"week_num": "2026-1", "dept_id": 1}]'
    payloads = spark.createDataFrame([(1, None, row + "\n"), (2, None, row + " <html>")],
                                     "fetch_id long, fetched_at timestamp, body string")
    assert [r.fetch_id for r in weekly_payload_rows(payloads).collect()] == [1]


def test_a_line_break_after_a_date_is_rejected(spark):
    devices = spark.createDataFrame([("a", "2023-01-02"), ("b", "2023-01-02\n")], "device_id string, install_date string")
    assert {r.device_id: r.rejected for r in normalise_timestamps(devices).collect()} == {"a": False, "b": True}


def test_dates_in_csv_stay_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,n\n2023-01-02,1\n2023-01-03,2\n")
    assert dict(read_csv(spark, str(tmp_path / "a.csv")).dtypes) == {"day": "string", "n": "int"}


def test_a_resent_packet_counts_on_its_own_day(spark):
    def packet(day):
        values = {"SIMID": "m", "__time": dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), "B1": "1,1,1,1,1"}
        return tuple(values.get(name) for name in BOND_PACKETS.fieldNames())

    report = duplicate_packet_report(spark.createDataFrame([packet(2), packet(3), packet(3)], BOND_PACKETS))
    assert sorted((r.day.day, r.packets, r.exact_copies, r.resent) for r in report.collect()) == [(2, 1, 0, 0), (3, 2, 1, 1)]


def test_streaming_reads_a_table_of_many_files(spark, sf001, tmp_path):
    read_table(spark, sf001, "bond_packets").repartition(3).write.parquet(str(tmp_path / "bond_packets.parquet"))
    assert stream_wires_query(spark, str(tmp_path)).count() == stream_wires_query(spark, sf001).count() > 0
