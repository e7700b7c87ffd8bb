"""Reference SQL of the streaming queries (DuckDB)."""

from bondlens.plans.inspection_sql import WIRES_CTE

STREAM_PIECES_SQL = "WITH" + WIRES_CTE + """,
ordered AS (
  SELECT *, lag(dt) OVER (PARTITION BY sim_id, mc_id, pieces_index ORDER BY dt) AS prev_dt
  FROM wires
),
marked AS (
  SELECT *, sum(CASE WHEN prev_dt IS NULL OR dt >= prev_dt + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY sim_id, mc_id, pieces_index ORDER BY dt
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT sim_id, mc_id, pieces_index, min(dt) AS session_start,
       max(dt) + INTERVAL 5 MINUTE AS session_end, count(*) AS n_rows,
       max(check_port) AS check_port, count(DISTINCT line_no) AS n_lines
FROM marked GROUP BY sim_id, mc_id, pieces_index, session_no"""
