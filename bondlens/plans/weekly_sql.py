"""Reference SQL of the weekly-statistics queries (DuckDB).

Week labels: '{year}-{floor((day_of_year - weekday + 9) / 7)}', Monday = 0;
the run day 2026-03-16 is a Monday, so last week is the label of 2026-03-15.
"""

_ELEMENT = ('[{"week_num":"VARCHAR","dept_id":"INTEGER","p_cnt":"FLOAT",'
            '"m_cnt":"FLOAT","shared_ratio":"FLOAT"}]')

_ROWS = f"""
payload_rows AS (
  SELECT fetch_id, fetched_at, e.week_num, e.dept_id, e.p_cnt, e.m_cnt, e.shared_ratio
  FROM (SELECT fetch_id, fetched_at, unnest(from_json(body, '{_ELEMENT}')) AS e
        FROM stat_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY')
  WHERE e IS NOT NULL
),
last_week AS (
  SELECT year(d) || '-' || ((dayofyear(d) - (isodow(d) - 1) + 9) // 7) AS label
  FROM (SELECT DATE '2026-03-15' AS d)
)"""

WEEKLY_PAYLOAD_ROWS_SQL = "WITH" + _ROWS + "\nSELECT * FROM payload_rows"

WEEKLY_SLICE_SQL = "WITH" + _ROWS + """
SELECT * FROM payload_rows WHERE week_num = (SELECT label FROM last_week)"""

APPEND_IF_ABSENT_SQL = "WITH" + _ROWS + """
SELECT week_num, dept_id, p_cnt, m_cnt, shared_ratio FROM payload_rows
WHERE week_num = '2026-11' AND NOT EXISTS (SELECT 1 FROM fixture_stats WHERE week_num = '2026-11')"""

LOAD_WEEKLY_FIXTURE_STATS_SQL = "WITH" + _ROWS + """,
chosen AS (
  SELECT fetch_id FROM stat_payloads WHERE fetched_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
)
SELECT week_num, dept_id, p_cnt, m_cnt, shared_ratio FROM payload_rows
WHERE fetch_id = (SELECT fetch_id FROM chosen)
  AND week_num = (SELECT label FROM last_week)
  AND NOT EXISTS (SELECT 1 FROM fixture_stats WHERE week_num = (SELECT label FROM last_week))"""

WEEKLY_STATS_LATEST_SQL = "WITH" + _ROWS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_num, dept_id
      ORDER BY fetched_at DESC, fetch_id DESC, p_cnt DESC NULLS LAST, m_cnt DESC NULLS LAST,
               shared_ratio DESC NULLS LAST) AS rn
  FROM payload_rows WHERE week_num IS NOT NULL AND dept_id IS NOT NULL
)
SELECT week_num, dept_id, p_cnt, m_cnt, shared_ratio, fetched_at FROM ranked WHERE rn = 1"""

REPAIR_WEEKLY_STATS_SQL = WEEKLY_STATS_LATEST_SQL.replace("SELECT week_num, dept_id, p_cnt, m_cnt", """,
stored AS (
  SELECT * FROM fixture_stats QUALIFY row_number() OVER (PARTITION BY week_num, dept_id
    ORDER BY p_cnt DESC NULLS LAST, m_cnt DESC NULLS LAST, shared_ratio DESC NULLS LAST) = 1
),
feed AS (SELECT week_num, dept_id, p_cnt, m_cnt""") + """),
merged AS (
  SELECT coalesce(f.week_num, s.week_num) AS week_num, coalesce(f.dept_id, s.dept_id) AS dept_id,
         coalesce(f.p_cnt, s.p_cnt) AS p_cnt, coalesce(f.m_cnt, s.m_cnt) AS m_cnt,
         coalesce(f.shared_ratio, s.shared_ratio) AS shared_ratio, s.week_num IS NULL AS fresh,
         f.week_num IS NULL AS alone, s.p_cnt AS p0, s.m_cnt AS m0, s.shared_ratio AS r0
  FROM stored s FULL JOIN feed f ON s.week_num = f.week_num AND s.dept_id IS NOT DISTINCT FROM f.dept_id
)
SELECT week_num, dept_id, p_cnt, m_cnt, shared_ratio,
       CASE WHEN fresh THEN 'added' WHEN alone THEN 'kept'
            WHEN p_cnt IS DISTINCT FROM p0 OR m_cnt IS DISTINCT FROM m0 OR shared_ratio IS DISTINCT FROM r0
            THEN 'changed' ELSE 'unchanged' END AS action
FROM merged"""
