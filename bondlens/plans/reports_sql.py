"""Reference SQL of the report queries (DuckDB), over the tables by name."""

from bondlens.plans.inspection_sql import KEPT_PACKETS_CTE, SCORED_CTE, TEMPLATES_CTE, VERDICTS_CTE, WIRES_CTE

DAILY_VERDICT_COUNTS_SQL = "WITH" + VERDICTS_CTE + """
SELECT CAST(timezone('UTC', dt) AS DATE) AS day, split_part(mc_id, '#', 1) AS sub_mc_id, code, count(*) AS verdicts
FROM verdicts GROUP BY ALL"""

MACHINE_DEFECT_RATES_SQL = "WITH" + VERDICTS_CTE + """
SELECT sim_id, count(*) FILTER (WHERE code IN (0, 1)) AS judged,
       count(*) FILTER (WHERE code = 1) AS failed,
       CASE WHEN count(*) FILTER (WHERE code IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE code = 1)) / (count(*) FILTER (WHERE code IN (0, 1))) END
         AS fail_rate,
       count(*) FILTER (WHERE code = 2) AS missing, count(*) FILTER (WHERE code = 4) AS extra,
       count(*) FILTER (WHERE code = 3) AS no_program
FROM verdicts GROUP BY sim_id"""

TOP_FAILING_MACHINES_SQL = "WITH" + VERDICTS_CTE + """,
per_machine AS (
  SELECT split_part(mc_id, '#', 1) AS sub_mc_id, sim_id, count(*) AS failures
  FROM verdicts WHERE code = 1 GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY sub_mc_id ORDER BY failures DESC) AS INTEGER) AS rank
  FROM per_machine
)
SELECT * FROM ranked WHERE rank <= 3"""

WIRE_FAILURE_HOTSPOTS_SQL = "WITH" + SCORED_CTE + """
SELECT sub_mc_id, line_no, count(*) AS scored, count(*) FILTER (WHERE code = 1) AS failed,
       (count(*) FILTER (WHERE code = 1)) / count(*) AS fail_share,
       avg(abs(lead_offset)) AS mean_abs_lead_offset, avg(abs(pad_offset)) AS mean_abs_pad_offset
FROM scored GROUP BY ALL"""

LATE_PACKET_REPORT_SQL = "WITH" + KEPT_PACKETS_CTE + """
SELECT SIMID, CAST(timezone('UTC', __time) AS DATE) AS event_day, count(*) AS packets,
       count(*) FILTER (WHERE TRY_STRPTIME(receive_date, '%Y-%m-%d')::DATE > CAST(timezone('UTC', __time) AS DATE)) AS late
FROM kept_packets GROUP BY ALL"""

PACKET_VALIDATION_REPORT_SQL = """
SELECT CAST(timezone('UTC', __time) AS DATE) AS day, SIMID,
  CASE WHEN device_type IS NULL OR device_type <> 'WB' THEN 'not_wb'
       WHEN receive_date IS NULL THEN 'no_receive_date'
       WHEN MachineType IS NULL THEN 'no_model'
       WHEN B1 IS NULL THEN 'no_first_slot'
       WHEN starts_with(B1, 'DIE') OR starts_with(B1, 'LEAD') OR starts_with(B1, '.0')
            OR contains(B1, 'j') OR contains(B1, 'ln') THEN 'status_text'
       ELSE 'accepted' END AS reason,
  count(*) AS packets
FROM bond_packets GROUP BY ALL"""

TEMPLATE_SPACING_DRIFT_SQL = "WITH" + SCORED_CTE + """,
q AS (SELECT *, max(code) OVER (PARTITION BY sim_id, mc_id, first_draw_time) AS vc FROM scored)
SELECT sub_mc_id, line_no, count(lead_offset) AS n, median(lead_offset) AS lead_median,
       median(pad_offset) AS pad_median
FROM q WHERE vc = 0 GROUP BY ALL"""

LINE_QUALITY_SUMMARY_SQL = "WITH" + VERDICTS_CTE + """
SELECT d.workshop, d.line_name, CAST(timezone('UTC', v.dt) AS DATE) AS day,
       count(*) FILTER (WHERE code = 0) AS qualified, count(*) FILTER (WHERE code = 1) AS failed,
       count(*) FILTER (WHERE code = 2) AS missing, count(*) FILTER (WHERE code = 3) AS no_program,
       count(*) FILTER (WHERE code = 4) AS extra
FROM verdicts v LEFT JOIN devices d ON v.sim_id = d.sim_id
GROUP BY ALL"""

_PIECES = "WITH" + WIRES_CTE + """,
pieces AS (
  SELECT sim_id, mc_id, pieces_index, min(sub_mc_id) AS sub_mc_id, min(dt) AS first_draw_time
  FROM wires GROUP BY sim_id, mc_id, pieces_index
)"""

MODEL_CHANGEOVERS_SQL = _PIECES + """,
seq AS (
  SELECT *, lag(sub_mc_id) OVER (PARTITION BY sim_id
            ORDER BY first_draw_time, sub_mc_id, pieces_index NULLS FIRST) AS prev
  FROM pieces
)
SELECT sim_id, first_draw_time AS at, prev AS from_model, sub_mc_id AS to_model
FROM seq WHERE prev IS NOT NULL AND prev <> sub_mc_id"""

MACHINE_HOURLY_THROUGHPUT_SQL = _PIECES + """
SELECT sim_id, timezone('UTC', date_trunc('hour', timezone('UTC', first_draw_time))) AS hour, count(*) AS pieces,
       count(DISTINCT sub_mc_id) AS models
FROM pieces GROUP BY ALL"""

MODELS_PER_PIECE_APPROX_SQL = "WITH" + WIRES_CTE + """
SELECT sim_id, pieces_index, count(DISTINCT sub_mc_id) AS n_models_est
FROM wires GROUP BY ALL"""

EXCEPTION_REPORT_SQL = "WITH" + VERDICTS_CTE + """,
failed AS (SELECT * FROM verdicts WHERE code <> 0),
esc AS (
  SELECT *, '<tr>' ||
    '<td>' || coalesce(replace(replace(replace(replace(replace(sim_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), '') || '</td>' ||
    '<td>' || coalesce(replace(replace(replace(replace(replace(mc_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), '') || '</td>' ||
    '<td>' || strftime(timezone('UTC', dt), '%Y-%m-%d %H:%M:%S') || '</td>' ||
    '<td>' || CAST(code AS VARCHAR) || '</td>' ||
    '<td>' || coalesce(replace(replace(replace(replace(replace(description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;'), '') || '</td>' ||
    '</tr>' AS h
  FROM failed
)
SELECT CAST(timezone('UTC', dt) AS DATE) AS day, count(*) AS failures,
       '<table><tr><th>sim_id</th><th>mc_id</th><th>dt</th><th>code</th><th>description</th></tr>'
       || string_agg(h, '' ORDER BY sim_id NULLS FIRST, mc_id NULLS FIRST, dt, code,
                     description NULLS FIRST) || '</table>' AS html
FROM esc GROUP BY ALL"""

TEMPLATE_COVERAGE_SQL = "WITH" + WIRES_CTE + """,
per_piece AS (
  SELECT sim_id, mc_id, pieces_index, sub_mc_id, min(dt) AS start FROM wires GROUP BY ALL
),
models AS (
  SELECT sub_mc_id, count(*) AS pieces, count(DISTINCT sim_id) AS machines,
         min(start) AS first_start, max(start) AS last_start
  FROM per_piece GROUP BY sub_mc_id
),
n AS (
  SELECT mc_id, count(*) AS n FROM template_wires
  WHERE mc_id IN (SELECT mc_id FROM model_headers WHERE status = 1) GROUP BY mc_id
)
SELECT m.*, CASE WHEN n.n IS NOT NULL THEN 'active'
                 WHEN m.sub_mc_id IN (SELECT mc_id FROM model_headers WHERE status = 0) THEN 'disabled'
                 ELSE 'missing' END AS template,
       n.n
FROM models m LEFT JOIN n ON m.sub_mc_id = n.mc_id"""

DUPLICATE_PACKET_REPORT_SQL = """
WITH exact AS (
  SELECT SIMID, CAST(timezone('UTC', __time) AS DATE) AS day, count(*) AS n
  FROM bond_packets
  GROUP BY SIMID, MachineType, __time, receive_date, device_type, ECount, Sendcount,
           B1, B2, B3, B4, B5, B6, B7, B8, B9, B10
),
per_day AS (SELECT SIMID, day, sum(n) AS packets, sum(n - 1) AS exact_copies FROM exact GROUP BY ALL),
resent AS (
  SELECT DISTINCT SIMID, __time, dense_rank() OVER (
    PARTITION BY SIMID, MachineType, Sendcount, B1, B2, B3, B4, B5, B6, B7, B8, B9, B10 ORDER BY __time) AS nth,
    MachineType, Sendcount, B1, B2, B3, B4, B5, B6, B7, B8, B9, B10
  FROM bond_packets
),
resent_day AS (
  SELECT SIMID, CAST(timezone('UTC', __time) AS DATE) AS day, count(*) FILTER (nth > 1) AS resent
  FROM resent GROUP BY ALL
)
SELECT p.SIMID, p.day, CAST(p.packets AS BIGINT) AS packets,
       CAST(p.exact_copies AS BIGINT) AS exact_copies, CAST(coalesce(r.resent, 0) AS BIGINT) AS resent
FROM per_day p LEFT JOIN resent_day r
  ON p.SIMID IS NOT DISTINCT FROM r.SIMID AND p.day = r.day"""

WIRE_USAGE_REPORT_SQL = "WITH" + WIRES_CTE + "," + TEMPLATES_CTE + """,
single AS (SELECT * EXCLUDE (dt), min(dt) AS dt FROM wires GROUP BY ALL)
SELECT CAST(timezone('UTC', dt) AS DATE) AS day, sim_id, sub_mc_id, count(*) AS wires,
       count(*) FILTER (wire_len IS NULL) AS unmeasured, sum(wire_len) AS used_um,
       sum(std_wire_len) FILTER (wire_len IS NOT NULL) AS template_um
FROM single LEFT JOIN active_tpl ON std_mc_id = sub_mc_id AND std_line_no = line_no
GROUP BY ALL"""

MACHINE_DRIFT_WARNINGS_SQL = "WITH" + SCORED_CTE + """,
passed AS (
  SELECT sim_id, sub_mc_id, CAST(timezone('UTC', first_draw_time) AS DATE) AS day,
         avg(lead_offset) AS lead, avg(pad_offset) AS pad
  FROM scored GROUP BY sim_id, mc_id, sub_mc_id, first_draw_time HAVING max(code) = 0
),
deviations AS (
  SELECT sim_id, sub_mc_id, 'lead' AS point, day, lead AS deviation FROM passed WHERE lead IS NOT NULL
  UNION ALL
  SELECT sim_id, sub_mc_id, 'pad', day, pad FROM passed WHERE pad IS NOT NULL
),
days AS (
  SELECT sim_id, sub_mc_id, point, day, count(*) AS pieces, avg(deviation) AS deviation FROM deviations GROUP BY ALL
),
judged AS (
  SELECT d.*, count(e.deviation) AS earlier_pieces, avg(e.deviation) AS normal, stddev_samp(e.deviation) AS spread
  FROM days d LEFT JOIN deviations e ON e.sim_id IS NOT DISTINCT FROM d.sim_id
    AND e.sub_mc_id IS NOT DISTINCT FROM d.sub_mc_id AND e.point = d.point AND e.day < d.day
  GROUP BY ALL
)
SELECT *, earlier_pieces >= 20
  AND abs(deviation - normal) > 3 * spread * sqrt(1 / pieces + 1 / earlier_pieces) AS warning
FROM judged"""

TRY_INACTIVE_TEMPLATES_SQL = "WITH" + VERDICTS_CTE.replace(
    "WHERE t.mc_id IN (SELECT mc_id FROM model_headers WHERE status = 1)", "") + """
SELECT c.mc_id, h.status, count(*) FILTER (v.code = 0) AS qualified, count(*) FILTER (v.code = 1) AS failed,
       count(*) FILTER (v.code = 2) AS missing, count(*) FILTER (v.code = 4) AS extra
FROM (SELECT DISTINCT mc_id FROM template_wires
      WHERE mc_id NOT IN (SELECT mc_id FROM model_headers WHERE status = 1 AND mc_id IS NOT NULL)) c
LEFT JOIN model_headers h ON h.mc_id = c.mc_id
LEFT JOIN verdicts v ON split_part(v.mc_id, '#', 1) = c.mc_id
GROUP BY ALL"""
