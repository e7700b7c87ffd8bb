"""From raw telemetry packets to typed wire rows.

All three steps are narrow (no shuffle): they run in the scan's stage, and
the packet filter's null tests reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlens.functions.numbers import decimal_number, distance, integer_part
from bondlens.functions.text import base_model
from bondlens.schemas import SLOT_NAMES

# Device type of wire bonders, the only packets that carry wire data.
BONDER_DEVICE_TYPE = "WB"
# Status messages a machine writes into the first slot instead of a wire:
# these prefixes, or text containing these fragments, mark a packet to drop.
STATUS_PREFIXES = ("DIE", "LEAD", ".0")
STATUS_FRAGMENTS = ("j", "ln")

WIRE_COLUMNS = [
    "sim_id", "mc_id", "sub_mc_id", "dt", "line_no", "pad_x", "pad_y", "lead_x", "lead_y",
    "wire_len", "check_port", "pieces_index",
]


def is_status_text(slot: Column) -> Column:
    """True when a slot holds a machine status message rather than a wire."""
    tests = [slot.startswith(p) for p in STATUS_PREFIXES]
    tests += [slot.contains(f) for f in STATUS_FRAGMENTS]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def packet_rejection(packets: DataFrame) -> Column:
    """The first acceptance rule a packet breaks, or 'accepted'."""
    return (
        F.when(F.col("device_type").isNull() | (F.col("device_type") != BONDER_DEVICE_TYPE), "not_wb")
        .when(F.col("receive_date").isNull(), "no_receive_date")
        .when(F.col("MachineType").isNull(), "no_model")
        .when(F.col("B1").isNull(), "no_first_slot")
        .when(is_status_text(F.col("B1")), "status_text")
        .otherwise("accepted")
    )


def filter_packets(packets: DataFrame) -> DataFrame:
    """Keep bonder packets with a receive date, a model and a wire in the first slot.

    Only ``B1`` is tested for status text; the other slots are parsed later.
    """
    return packets.where(
        (F.col("device_type") == BONDER_DEVICE_TYPE)
        & F.col("receive_date").isNotNull()
        & F.col("MachineType").isNotNull()
        & F.col("B1").isNotNull()
        & ~is_status_text(F.col("B1"))
    )


def unpivot_slots(packets: DataFrame, split_fields: bool = False,
                  carry: tuple[str, ...] = (), port_column: str = "ECount") -> DataFrame:
    """Ten rows per packet, one per slot, with the piece columns renamed.

    The model text loses leading and trailing spaces (U+0020) only. With
    ``split_fields`` each row also carries ``_f``, its comma-separated fields,
    split once inside the generator so that later steps never split again.
    ``carry`` names further columns copied to every slot row; ``port_column``
    is the column the declared wire count is read from.
    """
    ids = [
        F.col("SIMID").alias("sim_id"),
        F.btrim(F.col("MachineType"), F.lit(" ")).alias("mc_id"),
        F.col("__time").alias("dt"),
        F.col(port_column).alias("check_port"),
        F.col("Sendcount").alias("pieces_index"),
    ]

    # One SQL expression for the whole generator: same functions, built with
    # one call instead of one per slot and field.
    def slot(name: str) -> str:
        parts = [f"'{name}' AS slot", f"`{name}` AS payload"]
        if split_fields:
            parts.append(f"split(`{name}`, ',') AS _f")
        return "struct(" + ", ".join(parts) + ")"

    generator = F.expr("inline(array(" + ", ".join(slot(s) for s in SLOT_NAMES) + "))")
    return packets.select(*ids, *carry, generator)


def parse_wires(slots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed wire per slot whose first field is a positive wire number.

    A slot reads ``line_no,pad_x,pad_y,lead_x,lead_y``, pad first. Missing or
    non-numeric coordinates become null, fields after the fifth are ignored.
    """
    if "_f" not in slots.columns:
        slots = slots.withColumn("_f", F.split(F.col("payload"), ","))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    parsed = slots.select(
        "sim_id", "mc_id", "dt", "check_port", "pieces_index", *carry,
        integer_part(field(0)).alias("line_no"),
        decimal_number(field(1)).alias("pad_x"),
        decimal_number(field(2)).alias("pad_y"),
        decimal_number(field(3)).alias("lead_x"),
        decimal_number(field(4)).alias("lead_y"),
    ).where(F.col("line_no") > 0)
    return parsed.select(
        "sim_id", "mc_id", base_model(F.col("mc_id")).alias("sub_mc_id"), "dt", "line_no",
        "pad_x", "pad_y", "lead_x", "lead_y",
        distance(F.col("pad_x"), F.col("pad_y"), F.col("lead_x"), F.col("lead_y")).alias("wire_len"),
        "check_port", "pieces_index", *carry,
    )


def packet_piece_key(scope: tuple[str, ...] = ()) -> Column:
    """The piece key of a raw packet, equal to the wires' ``piece_key``."""
    return F.struct(*[F.col(c) for c in scope], F.col("SIMID").alias("sim_id"),
                    F.btrim(F.col("MachineType"), F.lit(" ")).alias("mc_id"),
                    F.col("Sendcount").alias("pieces_index"))


def packets_to_wires(packets: DataFrame, accepted: bool = False) -> DataFrame:
    """filter_packets, unpivot_slots and parse_wires in one narrow step."""
    kept = packets if accepted else filter_packets(packets)
    return parse_wires(unpivot_slots(kept, split_fields=True))


# Output order of wire rows: machine, model, time, then wire number.
WIRE_OUTPUT_ORDER = ["sim_id", "mc_id", "dt", "line_no"]


def order_wires(wires: DataFrame, within_partitions: bool = False,
                with_piece_index: bool = False) -> DataFrame:
    """Order wire rows for output, across the table or only inside each partition.

    A global order needs a range shuffle; ordering within partitions is enough
    when each output file only has to be sorted. Apply it last, just before
    writing: no step of the inspection depends on row order.
    """
    cols = WIRE_OUTPUT_ORDER[:3] + (["pieces_index"] if with_piece_index else []) + ["line_no"]
    return wires.sortWithinPartitions(*cols) if within_partitions else wires.orderBy(*cols)
