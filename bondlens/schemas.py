"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema avoids schema inference over the whole data
set and fails early when a column is missing or has another type.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Names of the ten wire slots of a telemetry packet, in slot order.
SLOT_NAMES = [f"B{i}" for i in range(1, 11)]

BOND_PACKETS = _struct(
    ("SIMID", StringType()),
    ("MachineType", StringType()),
    ("__time", TimestampType()),
    ("receive_date", StringType()),
    ("device_type", StringType()),
    ("ECount", IntegerType()),
    ("Sendcount", LongType()),
    *[(name, StringType()) for name in SLOT_NAMES],
)

MODEL_HEADERS = _struct(
    ("mc_id", StringType()),
    ("status", IntegerType()),
    ("owner", StringType()),
    ("remark", StringType()),
    ("updated_at", TimestampType()),
)

TEMPLATE_WIRES = _struct(
    ("mc_id", StringType()),
    ("line_no", IntegerType()),
    ("lead_x", DoubleType()),
    ("lead_y", DoubleType()),
    ("pad_x", DoubleType()),
    ("pad_y", DoubleType()),
    ("lead_threshold", DoubleType()),
    ("pad_threshold", DoubleType()),
    ("lead_diff", DoubleType()),
    ("pad_diff", DoubleType()),
    ("wire_len", DoubleType()),
)

JOB_MARKS = _struct(
    ("job_name", StringType()),
    ("pre_run_time", TimestampType()),
    ("status", IntegerType()),
)

MACHINE_STATUS = _struct(
    ("sim_id", StringType()),
    ("program_name", StringType()),
    ("dt", TimestampType()),
    ("code", IntegerType()),
    ("description", StringType()),
)

_DEC = DecimalType(18, 4)

BOM_ROWS = _struct(
    ("id", StringType()),
    ("steps", StringType()),
    ("replace_cpn", StringType()),
    ("upn", StringType()),
    ("source", StringType()),
    ("name", StringType()),
    ("spec", StringType()),
    ("unit", StringType()),
    ("qty", _DEC),
    ("waste", _DEC),
    ("position", StringType()),
    ("status", StringType()),
    ("toplimit", _DEC),
    ("id1", StringType()),
    ("mdate", TimestampType()),
    ("muser", StringType()),
    ("is_do", IntegerType()),
    ("remarks", StringType()),
    ("version", StringType()),
    ("op_code", StringType()),
    ("series_code", StringType()),
)

MATERIALS = _struct(
    ("part_code", StringType()),
    ("part_name", StringType()),
    ("part_spec", StringType()),
    ("type", StringType()),
    ("type2", StringType()),
    ("pixel", StringType()),
    ("process_spec", StringType()),
    ("muser", StringType()),
    ("mdate", TimestampType()),
)

STAT_PAYLOADS = _struct(
    ("fetch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("endpoint", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# One element of a weekly statistics response.
WEEKLY_STAT = _struct(
    ("week_num", StringType()),
    ("dept_id", IntegerType()),
    ("p_cnt", FloatType()),
    ("m_cnt", FloatType()),
    ("shared_ratio", FloatType()),
)

FIXTURE_STATS = WEEKLY_STAT

DEVICES = _struct(
    ("device_id", StringType()),
    ("sim_id", StringType()),
    ("device_name", StringType()),
    ("device_type", StringType()),
    ("workshop", StringType()),
    ("line_name", StringType()),
    ("status", StringType()),
    ("install_date", StringType()),
    ("remark", StringType()),
    ("updated_at", TimestampType()),
)

POWER_BOXES = _struct(
    ("box_id", StringType()),
    ("device_id", StringType()),
    ("box_code", StringType()),
    ("phase", IntegerType()),
    ("rated_kw", DoubleType()),
    ("enabled", BooleanType()),
    ("last_seen", TimestampType()),
)

VERDICTS = _struct(
    ("sim_id", StringType()),
    ("mc_id", StringType()),
    ("dt", TimestampType()),
    ("code", IntegerType()),
    ("description", StringType()),
    ("program_name", StringType()),
)

TABLES = {
    "bond_packets": BOND_PACKETS,
    "model_headers": MODEL_HEADERS,
    "template_wires": TEMPLATE_WIRES,
    "job_marks": JOB_MARKS,
    "machine_status": MACHINE_STATUS,
    "bom_rows": BOM_ROWS,
    "materials": MATERIALS,
    "stat_payloads": STAT_PAYLOADS,
    "fixture_stats": FIXTURE_STATS,
    "devices": DEVICES,
    "power_boxes": POWER_BOXES,
}
