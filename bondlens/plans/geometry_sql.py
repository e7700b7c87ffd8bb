"""Reference SQL of the position-ordered geometry steps (DuckDB)."""

from bondlens.plans.inspection_sql import _COLS, _TRIMMED

_NORMALISED = _TRIMMED + f""",
origins AS (
  SELECT sim_id, mc_id, pieces_index, pad_x AS ox, pad_y AS oy FROM (
    SELECT *, row_number() OVER (PARTITION BY sim_id, mc_id, pieces_index
                                 ORDER BY pad_x + pad_y, line_no, pad_x, pad_y) AS rn
    FROM comparable WHERE pad_x IS NOT NULL AND pad_y IS NOT NULL)
  WHERE rn = 1
),
normalised AS (
  SELECT c.sim_id, c.mc_id, c.sub_mc_id, c.dt, c.line_no,
         c.pad_x - coalesce(o.ox, 0) AS pad_x, c.pad_y - coalesce(o.oy, 0) AS pad_y,
         c.lead_x - coalesce(o.ox, 0) AS lead_x, c.lead_y - coalesce(o.oy, 0) AS lead_y,
         c.wire_len, c.check_port, c.pieces_index, c.first_draw_time, c.cnt
  FROM comparable c LEFT JOIN origins o
    ON c.sim_id IS NOT DISTINCT FROM o.sim_id AND c.mc_id = o.mc_id
   AND c.pieces_index IS NOT DISTINCT FROM o.pieces_index
)"""

_ORDERED = _NORMALISED + f""",
corners AS (
  SELECT sim_id, mc_id, pieces_index, pad_x AS cx, pad_y AS cy, line_no AS cl FROM (
    SELECT *, row_number() OVER (PARTITION BY sim_id, mc_id, pieces_index
                                 ORDER BY pad_x + pad_y DESC, line_no, pad_x DESC, pad_y DESC) AS rn
    FROM normalised WHERE pad_x IS NOT NULL AND pad_y IS NOT NULL)
  WHERE rn = 1
),
sided AS (
  SELECT n.*, CASE WHEN k.cx <> 0 THEN k.cy / k.cx END AS slope,
         CASE WHEN (n.line_no = k.cl AND n.pad_x = k.cx AND n.pad_y = k.cy)
                   OR (CASE WHEN k.cx <> 0 THEN k.cy / k.cx END) * n.pad_x <= n.pad_y
              THEN 0 ELSE 1 END AS side
  FROM normalised n LEFT JOIN corners k
    ON n.sim_id IS NOT DISTINCT FROM k.sim_id AND n.mc_id = k.mc_id
   AND n.pieces_index IS NOT DISTINCT FROM k.pieces_index
),
ordered AS (
  SELECT *, CAST(rank() OVER (PARTITION BY sim_id, mc_id, pieces_index, side
                              ORDER BY pad_x + pad_y NULLS FIRST) AS INTEGER) AS side_rank
  FROM sided
)"""

_DIAGONAL = _ORDERED + """,
diag_lagged AS (
  SELECT *, lag(lead_x) OVER w AS plx, lag(lead_y) OVER w AS ply,
            lag(pad_x) OVER w AS ppx, lag(pad_y) OVER w AS ppy
  FROM ordered
  WINDOW w AS (PARTITION BY sim_id, mc_id, first_draw_time, pieces_index
               ORDER BY side, side_rank, line_no, dt NULLS FIRST, pad_x NULLS FIRST,
                        pad_y NULLS FIRST, lead_x NULLS FIRST, lead_y NULLS FIRST)
)"""

NORMALISE_ORIGIN_SQL = "WITH" + _NORMALISED + "\nSELECT * FROM normalised"

ORDER_BY_DIAGONAL_SQL = "WITH" + _ORDERED + f"\nSELECT {_COLS}, slope, side, side_rank FROM ordered"

DIAGONAL_DISTANCES_SQL = "WITH" + _DIAGONAL + f"""
SELECT {_COLS}, slope, side, side_rank,
       sqrt((lead_x - plx) * (lead_x - plx) + (lead_y - ply) * (lead_y - ply)) AS lead_len,
       sqrt((pad_x - ppx) * (pad_x - ppx) + (pad_y - ppy) * (pad_y - ppy)) AS pad_len
FROM diag_lagged"""

SCORE_ABSOLUTE_SQL = "WITH" + _NORMALISED + f""",
abs_joined AS (
  SELECT n.*, t.lead_threshold, t.pad_threshold,
         sqrt((n.lead_x - t.std_lead_x) * (n.lead_x - t.std_lead_x)
              + (n.lead_y - t.std_lead_y) * (n.lead_y - t.std_lead_y)) AS lead_offset,
         sqrt((n.pad_x - t.std_pad_x) * (n.pad_x - t.std_pad_x)
              + (n.pad_y - t.std_pad_y) * (n.pad_y - t.std_pad_y)) AS pad_offset
  FROM normalised n LEFT JOIN active_tpl t ON n.sub_mc_id = t.std_mc_id AND n.line_no = t.std_line_no
)
SELECT {_COLS}, lead_threshold, pad_threshold, lead_offset, pad_offset,
       CASE WHEN lead_offset > lead_threshold OR pad_offset > pad_threshold THEN 1 ELSE 0 END AS code
FROM abs_joined"""
