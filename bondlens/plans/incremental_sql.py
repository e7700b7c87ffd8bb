"""Reference SQL of one incremental run's queries (DuckDB).

Run time 2026-03-16 00:00:00 UTC; marks from ``job_marks``; overlap 15 and
cap 45 minutes.
"""

from bondlens.plans.inspection_sql import VERDICTS_CTE, WIRES_CTE, _TEMPLATES

_START = """
run_marks AS (
  SELECT (SELECT pre_run_time FROM job_marks WHERE job_name = 'bond_raw_mark') AS raw_mark,
         (SELECT pre_run_time FROM job_marks WHERE job_name = 'bond_result_mark') AS result_mark,
         TIMESTAMPTZ '2026-03-16 00:00:00+00' AS now
),
run_start AS (
  SELECT CASE WHEN raw_mark IS NULL THEN now - INTERVAL 45 MINUTE
              ELSE greatest(raw_mark - INTERVAL 15 MINUTE, now - INTERVAL 45 MINUTE) END AS start
  FROM run_marks
),"""

_SLICE_FILTER = "    AND __time > (SELECT start FROM run_start)\n"


def _sliced(chain: str) -> str:
    return "WITH" + _START + chain.replace("    AND B1 IS NOT NULL\n",
                                          "    AND B1 IS NOT NULL\n" + _SLICE_FILTER, 1)


LOOKBACK_SLICE_SQL = _sliced(WIRES_CTE) + "\nSELECT * FROM kept_packets"

HIGH_WATER_MARK_SQL = "WITH" + _START + WIRES_CTE + """
SELECT coalesce(timezone('UTC', date_trunc('second', timezone('UTC', max(__time)))), (SELECT raw_mark FROM run_marks)) AS mark
FROM kept_packets"""

NEW_WIRE_ARCHIVE_SQL = _sliced(WIRES_CTE) + """
SELECT sim_id, mc_id, dt, line_no, lead_x, lead_y, pad_x, pad_y, check_port, pieces_index,
       '2026-03-16 00:00:00' AS load_time
FROM wires
WHERE (SELECT raw_mark FROM run_marks) IS NULL OR dt > (SELECT raw_mark FROM run_marks)"""

NEW_VERDICTS_SQL = _sliced(VERDICTS_CTE) + """
SELECT * FROM verdicts
WHERE (SELECT result_mark FROM run_marks) IS NULL OR dt > (SELECT result_mark FROM run_marks)"""

INSPECT_INCREMENTAL_RUN_SQL = NEW_VERDICTS_SQL

_DT_TEXT = ("strftime(timezone('UTC', dt), '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(dt) % 1000000 = 0 THEN '' "
            "ELSE '.' || rtrim(lpad(CAST(epoch_us(dt) % 1000000 AS VARCHAR), 6, '0'), '0') END")

PUBLISH_VERDICT_MESSAGES_SQL = NEW_VERDICTS_SQL.replace(
    "\nSELECT * FROM verdicts\nWHERE", f"""
SELECT sim_id, mc_id, dt, code,
       CAST(json_object('sim_id', sim_id, 'mc_id', mc_id, 'dt', {_DT_TEXT}, 'code', code,
                        'description', description, 'program_name', program_name) AS VARCHAR) AS message
FROM verdicts
WHERE""")

_UPSERT = VERDICTS_CTE + """,
merged_status AS (
  SELECT sim_id, program_name, dt, code, description FROM (
    SELECT *, row_number() OVER (PARTITION BY sim_id, program_name
                                 ORDER BY dt DESC NULLS LAST, code DESC NULLS LAST,
                                          description DESC NULLS LAST) AS rn
    FROM (SELECT sim_id, program_name, dt, code, description FROM machine_status
          UNION ALL
          SELECT sim_id, program_name, dt, code, description FROM verdicts))
  WHERE rn = 1
)"""

STATUS_UPSERT_SQL = "WITH" + _UPSERT + "\nSELECT * FROM merged_status"

PUBLISH_STATUS_MESSAGES_SQL = "WITH" + _UPSERT + """
SELECT sim_id, program_name,
       CASE WHEN sim_id IS NOT NULL THEN
         CAST(json_object(sim_id, CAST(code AS VARCHAR) || '*' || coalesce(description, 'null')) AS VARCHAR)
       END AS message
FROM merged_status m
WHERE EXISTS (SELECT 1 FROM verdicts v WHERE v.sim_id IS NOT DISTINCT FROM m.sim_id
                                         AND v.program_name IS NOT DISTINCT FROM m.program_name)"""

INPUT_PRESENCE_CHECK_SQL = _sliced(WIRES_CTE) + "," + _TEMPLATES + """
SELECT 'packets' AS input, count(*) AS rows, count(*) > 0 AS ok FROM kept_packets
UNION ALL
SELECT 'templates', count(*), count(*) > 0 FROM active_tpl"""
