"""Reference SQL of the inspection steps, for checking the Spark plans.

Each constant is a self-contained query over tables registered under their
own names (``bond_packets``, ``model_headers``, ``template_wires``). They are
written for DuckDB and state the expected result in plain window-function
SQL, independently of the Spark plan's aggregate-and-join layout.
"""

_KEPT_PACKETS = """
kept_packets AS (
  SELECT * FROM bond_packets
  WHERE device_type = 'WB' AND receive_date IS NOT NULL AND MachineType IS NOT NULL
    AND B1 IS NOT NULL
    AND NOT (starts_with(B1, 'DIE') OR starts_with(B1, 'LEAD') OR starts_with(B1, '.0')
             OR contains(B1, 'j') OR contains(B1, 'ln'))
)"""

_SLOTS = _KEPT_PACKETS + """,
slots AS (
  SELECT SIMID AS sim_id, trim(MachineType, ' ') AS mc_id, __time AS dt, ECount AS check_port,
         Sendcount AS pieces_index, 'B' || i AS slot,
         [B1, B2, B3, B4, B5, B6, B7, B8, B9, B10][i] AS payload
  FROM kept_packets, range(1, 11) AS r(i)
)"""

_NUM = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"
_INT = "'^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$'"


def _dec(field: str) -> str:
    return f"CASE WHEN regexp_matches({field}, {_NUM}) THEN TRY_CAST(trim({field}) AS DOUBLE) END"


_WIRES = _SLOTS + f""",
fields AS (SELECT *, string_split(payload, ',') AS f FROM slots),
parsed AS (
  SELECT sim_id, mc_id, dt, check_port, pieces_index,
         CASE WHEN regexp_matches(f[1], {_INT})
              THEN TRY_CAST(regexp_extract(f[1], {_INT}, 1) AS INTEGER) END AS line_no,
         {_dec('f[2]')} AS pad_x, {_dec('f[3]')} AS pad_y,
         {_dec('f[4]')} AS lead_x, {_dec('f[5]')} AS lead_y
  FROM fields
),
wires AS (
  SELECT sim_id, mc_id, split_part(mc_id, '#', 1) AS sub_mc_id, dt, line_no, pad_x, pad_y,
         lead_x, lead_y, sqrt((lead_x - pad_x) * (lead_x - pad_x) + (lead_y - pad_y) * (lead_y - pad_y)) AS wire_len,
         check_port, pieces_index
  FROM parsed WHERE line_no > 0
)"""

_TEMPLATES = """
active_tpl AS (
  SELECT t.mc_id AS std_mc_id, t.line_no AS std_line_no, t.lead_x AS std_lead_x,
         t.lead_y AS std_lead_y, t.pad_x AS std_pad_x, t.pad_y AS std_pad_y,
         t.lead_threshold, t.pad_threshold, t.lead_diff AS std_lead_diff,
         t.pad_diff AS std_pad_diff, t.wire_len AS std_wire_len
  FROM template_wires t
  WHERE t.mc_id IN (SELECT mc_id FROM model_headers WHERE status = 1)
),
tpl_counts AS (SELECT std_mc_id, count(*) AS std_mod_line_cnt FROM active_tpl GROUP BY std_mc_id)"""

_PROFILE = _WIRES + """,
index_models AS (
  SELECT sim_id, pieces_index, count(DISTINCT sub_mc_id) AS n_models
  FROM wires GROUP BY sim_id, pieces_index
),
profile AS (
  SELECT w.*, min(dt) OVER piece AS first_draw_time, count(*) OVER piece AS cnt
  FROM wires w
  WINDOW piece AS (PARTITION BY sim_id, mc_id, pieces_index)
),
kept AS (
  SELECT p.* FROM profile p JOIN index_models m
    ON p.sim_id IS NOT DISTINCT FROM m.sim_id AND p.pieces_index IS NOT DISTINCT FROM m.pieces_index
  WHERE m.n_models <= 1
),""" + _TEMPLATES + """,
routed AS (
  SELECT k.*, c.std_mod_line_cnt AS n,
    CASE WHEN c.std_mod_line_cnt IS NULL THEN 'no_template'
         WHEN k.check_port IS NULL THEN 'unrouted'
         WHEN k.check_port < c.std_mod_line_cnt THEN 'missing'
         WHEN k.check_port = c.std_mod_line_cnt AND k.cnt = k.check_port THEN 'full'
         WHEN k.check_port = c.std_mod_line_cnt + 1 THEN 'missing_and_extra'
         WHEN k.check_port = c.std_mod_line_cnt + 2 AND k.cnt = k.check_port THEN 'linked'
         WHEN k.check_port > c.std_mod_line_cnt + 2 THEN 'extra'
         ELSE 'unrouted' END AS branch
  FROM kept k LEFT JOIN tpl_counts c ON k.sub_mc_id = c.std_mc_id
)"""

_COLS = ("sim_id, mc_id, sub_mc_id, dt, line_no, pad_x, pad_y, lead_x, lead_y, wire_len, "
         "check_port, pieces_index, first_draw_time, cnt")

_TRIMMED = _PROFILE + f""",
linked AS (
  SELECT *, rank() OVER (PARTITION BY sim_id, mc_id, pieces_index ORDER BY line_no) AS ra,
            rank() OVER (PARTITION BY sim_id, mc_id, pieces_index ORDER BY line_no DESC) AS rd
  FROM routed WHERE branch = 'linked'
),
linked_groups AS (
  SELECT *, (ra <= 2 OR rd <= 2) AS cand,
         (ra <= 2 OR rd <= 2) AND line_no IN (1, 2) AS head,
         (ra <= 2 OR rd <= 2) AND line_no NOT IN (1, 2) AS tail
  FROM linked
),
linked_totals AS (
  SELECT *, sum(CASE WHEN head THEN wire_len END) OVER p AS ht,
            sum(CASE WHEN tail THEN wire_len END) OVER p AS tt,
            bool_or(head) OVER p AS hh, bool_or(tail) OVER p AS th
  FROM linked_groups WINDOW p AS (PARTITION BY sim_id, mc_id, pieces_index)
),
linked_decided AS (
  SELECT *, coalesce((ht IS NULL AND tt IS NOT NULL) OR ht < tt, false) AS hs,
            coalesce((tt IS NULL AND ht IS NOT NULL) OR tt < ht, false) AS ts
  FROM linked_totals
),
survivors AS (
  SELECT * FROM linked_decided
  WHERE NOT (cand AND (NOT (hh AND th) OR (head AND hs) OR (tail AND ts) OR (NOT hs AND NOT ts)))
),
trimmed AS (
  SELECT sim_id, mc_id, sub_mc_id, dt,
         CAST(rank() OVER (PARTITION BY sim_id, mc_id, pieces_index ORDER BY line_no) AS INTEGER) AS line_no,
         pad_x, pad_y, lead_x, lead_y, wire_len, check_port, pieces_index, first_draw_time, cnt
  FROM survivors
),
comparable AS (
  SELECT {_COLS} FROM routed WHERE branch = 'full'
  UNION ALL
  SELECT {_COLS} FROM trimmed
)"""

_SPACED = _TRIMMED + """,
lagged AS (
  SELECT *, lag(lead_x) OVER w AS plx, lag(lead_y) OVER w AS ply,
            lag(pad_x) OVER w AS ppx, lag(pad_y) OVER w AS ppy
  FROM comparable
  WINDOW w AS (PARTITION BY sim_id, mc_id, first_draw_time, pieces_index
               ORDER BY line_no NULLS FIRST, dt NULLS FIRST, pad_x NULLS FIRST, pad_y NULLS FIRST,
                        lead_x NULLS FIRST, lead_y NULLS FIRST)
),
spaced AS (
  SELECT * EXCLUDE (plx, ply, ppx, ppy),
         sqrt((lead_x - plx) * (lead_x - plx) + (lead_y - ply) * (lead_y - ply)) AS lead_len,
         sqrt((pad_x - ppx) * (pad_x - ppx) + (pad_y - ppy) * (pad_y - ppy)) AS pad_len
  FROM lagged
)"""

_SCORED = _SPACED + """,
joined AS (
  SELECT s.*, t.std_lead_diff, t.std_pad_diff, t.lead_threshold, t.pad_threshold,
         s.lead_len - t.std_lead_diff AS lead_offset, s.pad_len - t.std_pad_diff AS pad_offset
  FROM spaced s LEFT JOIN active_tpl t ON s.sub_mc_id = t.std_mc_id AND s.line_no = t.std_line_no
),
scored AS (
  SELECT *, CASE WHEN abs(lead_offset) > lead_threshold OR abs(pad_offset) > pad_threshold
                 THEN 1 ELSE 0 END AS code
  FROM joined
)"""

_VERDICTS = _SCORED + """,
v_no_template AS (
  SELECT sim_id, mc_id, min(dt) AS dt, 3 AS code, 'NO PROGRAM' AS description
  FROM routed WHERE branch = 'no_template' GROUP BY sim_id, mc_id
),
v_missing AS (
  SELECT sim_id, mc_id, first_draw_time AS dt, 2 AS code,
         'lackWire: [actual/required: ' || max(check_port) || '/' ||
         CASE WHEN max(check_port) < max(n) THEN max(n) ELSE max(n) + 2 END || ']' AS description
  FROM routed WHERE branch IN ('missing', 'missing_and_extra')
  GROUP BY sim_id, mc_id, first_draw_time
),
v_extra AS (
  SELECT sim_id, mc_id, first_draw_time AS dt, 4 AS code,
         'outOfBond: [actual/required:' || max(check_port) || '/' ||
         CASE WHEN max(check_port) = max(n) + 1 THEN max(n) ELSE max(n) + 2 END || ']' AS description
  FROM routed WHERE branch IN ('missing_and_extra', 'extra')
  GROUP BY sim_id, mc_id, first_draw_time
),
v_geometry AS (
  SELECT sim_id, mc_id, first_draw_time AS dt, max(code) AS code,
         coalesce(string_agg('ln' || line_no || 'LeOf' || coalesce(format('{:,.1f}', lead_offset), 'null')
                             || 'PaOf' || coalesce(format('{:,.1f}', pad_offset), 'null'), ';'
                             ORDER BY line_no, dt,
                             'ln' || line_no || 'LeOf' || coalesce(format('{:,.1f}', lead_offset), 'null')
                             || 'PaOf' || coalesce(format('{:,.1f}', pad_offset), 'null'))
                  FILTER (WHERE code = 1), 'qualified') AS description
  FROM scored GROUP BY sim_id, mc_id, first_draw_time
),
verdicts AS (
  SELECT *, 'wb_comparison' AS program_name FROM (
    SELECT * FROM v_no_template UNION ALL SELECT * FROM v_missing
    UNION ALL SELECT * FROM v_extra UNION ALL SELECT * FROM v_geometry)
)"""

FILTER_PACKETS_SQL = "WITH" + _KEPT_PACKETS + "\nSELECT * FROM kept_packets"

UNPIVOT_SLOTS_SQL = "WITH" + _SLOTS + "\nSELECT * FROM slots"

PARSE_WIRES_SQL = "WITH" + _WIRES + "\nSELECT * FROM wires"

ACTIVE_TEMPLATES_SQL = "WITH" + _TEMPLATES + "\nSELECT * FROM active_tpl"

TEMPLATE_WIRE_COUNTS_SQL = "WITH" + _TEMPLATES + "\nSELECT * FROM tpl_counts"

DISABLED_MODELS_SQL = "SELECT DISTINCT mc_id FROM model_headers WHERE status = 0"

PIECE_PROFILE_SQL = "WITH" + _PROFILE + f"\nSELECT {_COLS} FROM profile"

MODELS_PER_PIECE_SQL = "WITH" + _PROFILE + "\nSELECT * FROM index_models"

DROP_MIXED_PIECES_SQL = "WITH" + _PROFILE + f"\nSELECT {_COLS} FROM kept"

ROUTE_PIECES_SQL = "WITH" + _PROFILE + """
SELECT DISTINCT sim_id, mc_id, pieces_index, check_port, sub_mc_id, first_draw_time, cnt, n, branch
FROM routed"""

UNROUTED_PIECES_SQL = "WITH" + _PROFILE.replace(
    "  WHERE m.n_models <= 1\n),", "),", 1) + """,
classified AS (
  SELECT r.*, CASE WHEN m.n_models > 1 THEN 'mixed_models'
                   WHEN r.n IS NOT NULL AND r.check_port IS NULL THEN 'no_declared_count'
                   WHEN r.n IS NOT NULL AND r.check_port IN (r.n, r.n + 2) AND r.cnt <> r.check_port
                        THEN 'count_mismatch' END AS reason
  FROM routed r JOIN index_models m
    ON r.sim_id IS NOT DISTINCT FROM m.sim_id AND r.pieces_index IS NOT DISTINCT FROM m.pieces_index
)
SELECT sim_id, mc_id, pieces_index, reason, count(*) AS rows
FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

TRIM_LINK_WIRES_SQL = "WITH" + _TRIMMED + f"\nSELECT {_COLS} FROM trimmed"

NEIGHBOUR_DISTANCES_SQL = "WITH" + _SPACED + f"\nSELECT {_COLS}, lead_len, pad_len FROM spaced"

_SCORED_COLS = (_COLS + ", lead_len, pad_len, std_lead_diff, std_pad_diff, lead_threshold, "
                "pad_threshold, lead_offset, pad_offset, code")

SCORE_WIRES_SQL = "WITH" + _SCORED + f"\nSELECT {_SCORED_COLS} FROM scored"

SCORE_ONE_SIDED_SQL = "WITH" + _SCORED.replace(
    "abs(lead_offset) > lead_threshold OR abs(pad_offset) > pad_threshold",
    "lead_offset > lead_threshold OR pad_offset > pad_threshold") + \
    f"\nSELECT {_SCORED_COLS} FROM scored"

NO_TEMPLATE_VERDICTS_SQL = "WITH" + _VERDICTS + "\nSELECT * FROM v_no_template"

MISSING_WIRE_VERDICTS_SQL = "WITH" + _VERDICTS + "\nSELECT * FROM v_missing"

EXTRA_WIRE_VERDICTS_SQL = "WITH" + _VERDICTS + "\nSELECT * FROM v_extra"

GEOMETRY_VERDICTS_SQL = "WITH" + _VERDICTS + "\nSELECT * FROM v_geometry"

INSPECT_PIECES_SQL = "WITH" + _VERDICTS + "\nSELECT * FROM verdicts"

# The inspection's verdicts as a CTE chain ending in ``verdicts``, for reports.
VERDICTS_CTE = _VERDICTS

SPLIT_DISABLED_SQL = "WITH" + _VERDICTS + """
SELECT v.*, v.mc_id IN (SELECT mc_id FROM model_headers WHERE status = 0 AND mc_id IS NOT NULL)
       AS disabled
FROM verdicts v"""

OVERRIDE_DISABLED_SQL = "WITH" + _VERDICTS + """,
disabled AS (SELECT DISTINCT mc_id FROM model_headers WHERE status = 0 AND mc_id IS NOT NULL)
SELECT sim_id, mc_id, dt,
       CASE WHEN mc_id IN (SELECT mc_id FROM disabled) THEN 0 ELSE code END AS code,
       CASE WHEN mc_id IN (SELECT mc_id FROM disabled) THEN 'Invalidation' ELSE description END
         AS description,
       program_name
FROM verdicts"""

REPLAY_INSPECTION_SLICE_SQL = "WITH" + _VERDICTS.replace(
    "    AND B1 IS NOT NULL\n",
    "    AND B1 IS NOT NULL\n"
    "    AND __time BETWEEN TIMESTAMPTZ '2026-03-08 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59+00'\n"
    "    AND starts_with(MachineType, 'KT')\n", 1) + "\nSELECT * FROM verdicts"

# CTE chains for queries built on the inspection's stages: they end in
# ``kept_packets``, ``wires``, ``profile``/``routed`` and ``scored``.
KEPT_PACKETS_CTE = _KEPT_PACKETS
WIRES_CTE = _WIRES
TEMPLATES_CTE = _TEMPLATES
PROFILE_CTE = _PROFILE
SCORED_CTE = _SCORED

ORDER_WIRES_SQL = "WITH" + _PROFILE + f"""
SELECT row_number() OVER (ORDER BY sim_id NULLS FIRST, mc_id NULLS FIRST, first_draw_time NULLS FIRST,
         pieces_index NULLS FIRST, line_no NULLS FIRST, dt NULLS FIRST, pad_x NULLS FIRST, pad_y NULLS FIRST,
         lead_x NULLS FIRST, lead_y NULLS FIRST, check_port NULLS FIRST) AS position, {_COLS}
FROM profile"""

FAILURE_EPISODES_SQL = "WITH" + _VERDICTS + """,
judged AS (
  SELECT *, count(*) FILTER (WHERE code = 0) OVER (PARTITION BY sim_id, mc_id ORDER BY dt, code) AS goods
  FROM verdicts WHERE code IN (0, 1)
),
good_at AS (SELECT sim_id, mc_id, goods, dt FROM judged WHERE code = 0)
SELECT j.sim_id, j.mc_id, min(j.dt) AS started, max(j.dt) AS last_failed, count(*) AS failures,
       min(g.dt) AS recovered
FROM judged j LEFT JOIN good_at g ON g.sim_id IS NOT DISTINCT FROM j.sim_id
  AND g.mc_id IS NOT DISTINCT FROM j.mc_id AND g.goods = j.goods + 1
WHERE j.code = 1 GROUP BY j.sim_id, j.mc_id, j.goods"""

PROPOSE_TEMPLATES_SQL = "WITH" + _PROFILE + """,
own AS (SELECT * FROM kept WHERE NOT EXISTS (SELECT 1 FROM tpl_counts WHERE std_mc_id = sub_mc_id)),
complete AS (
  SELECT sim_id, mc_id, pieces_index, sub_mc_id, cnt,
         max(CASE WHEN line_no = 1 THEN pad_x END) AS x1, max(CASE WHEN line_no = 1 THEN pad_y END) AS y1
  FROM own GROUP BY ALL
  HAVING count(*) FILTER (WHERE check_port = cnt) = count(*) AND count(DISTINCT line_no) = cnt
     AND min(line_no) = 1 AND max(line_no) = cnt AND count(*) = cnt
),
chosen AS (
  SELECT sub_mc_id, cnt, count(*) AS pieces FROM complete GROUP BY sub_mc_id, cnt
  QUALIFY row_number() OVER (PARTITION BY sub_mc_id ORDER BY count(*) DESC, cnt) = 1
),
drafts AS (
  SELECT o.sub_mc_id AS mc_id, o.line_no, c.pieces,
         median(o.lead_x - p.x1) AS lead_x, median(o.lead_y - p.y1) AS lead_y,
         median(o.pad_x - p.x1) AS pad_x, median(o.pad_y - p.y1) AS pad_y
  FROM own o JOIN complete p ON o.sim_id IS NOT DISTINCT FROM p.sim_id AND o.mc_id IS NOT DISTINCT FROM p.mc_id
    AND o.pieces_index IS NOT DISTINCT FROM p.pieces_index
  JOIN chosen c ON c.sub_mc_id = p.sub_mc_id AND c.cnt = p.cnt
  GROUP BY ALL
)
SELECT *, sqrt(pow(lead_x - lag(lead_x) OVER w, 2) + pow(lead_y - lag(lead_y) OVER w, 2)) AS lead_diff,
       sqrt(pow(pad_x - lag(pad_x) OVER w, 2) + pow(pad_y - lag(pad_y) OVER w, 2)) AS pad_diff,
       sqrt(pow(pad_x - lead_x, 2) + pow(pad_y - lead_y, 2)) AS wire_len
FROM drafts WINDOW w AS (PARTITION BY mc_id ORDER BY line_no)"""
