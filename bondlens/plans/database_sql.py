"""Reference SQL of the totals a machine has after one run into empty history tables (DuckDB)."""

from bondlens.plans.incremental_sql import NEW_VERDICTS_SQL, NEW_WIRE_ARCHIVE_SQL

MACHINE_TOTALS_SQL = f"""
WITH new_wires AS ({NEW_WIRE_ARCHIVE_SQL}),
new_verdicts AS ({NEW_VERDICTS_SQL}),
current_status AS (
  SELECT sim_id, dt, code, description FROM (
    SELECT sim_id, program_name, dt, code, description FROM machine_status
    UNION ALL SELECT sim_id, program_name, dt, code, description FROM new_verdicts)
  WHERE program_name = 'wb_comparison'
  QUALIFY row_number() OVER (PARTITION BY sim_id ORDER BY dt DESC NULLS LAST, code DESC NULLS LAST,
                                                        description DESC NULLS LAST) = 1
),
machines AS (SELECT sim_id FROM new_wires UNION SELECT sim_id FROM new_verdicts UNION SELECT sim_id FROM current_status)
SELECT m.sim_id, (SELECT count(*) FROM new_wires w WHERE w.sim_id IS NOT DISTINCT FROM m.sim_id) AS wires,
       (SELECT count(*) FROM new_verdicts v WHERE v.sim_id IS NOT DISTINCT FROM m.sim_id) AS verdicts,
       s.dt, s.code, s.description
FROM machines m LEFT JOIN current_status s ON s.sim_id IS NOT DISTINCT FROM m.sim_id"""
