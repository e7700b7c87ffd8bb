"""Reference SQL of the equipment queries (DuckDB), over ``devices``."""

SNAPSHOT_EQUIPMENT_SQL = "SELECT *, '20260316000000' AS update_time FROM devices"


def _layout(sep: str) -> str:
    s = "[" + sep + "]"
    return ("^([0-9]{4})" + s + "([0-9]{1,2})(?:" + s +
            "([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?)?$")


_PARTS = " UNION ALL ".join(
    f"""SELECT device_id, regexp_extract(install_date, '{_layout(sep)}',
               ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
        FROM devices WHERE regexp_matches(install_date, '{_layout(sep)}')"""
    for sep in ("-", "/", "."))

NORMALISE_TIMESTAMPS_SQL = f"""
WITH parts AS ({_PARTS}),
parsed AS (
  SELECT device_id,
         CASE WHEN coalesce(nullif(p.s, ''), '0')::INT <= 59 THEN
           TRY_STRPTIME(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0')
                        || ' ' || lpad(coalesce(nullif(p.h, ''), '0'), 2, '0') || ':'
                        || lpad(coalesce(nullif(p.mi, ''), '0'), 2, '0') || ':'
                        || lpad(coalesce(nullif(p.s, ''), '0'), 2, '0'), '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM parts
)
SELECT d.device_id, d.install_date, p.ts AS install_ts,
       d.install_date IS NOT NULL AND p.ts IS NULL AS rejected
FROM devices d LEFT JOIN parsed p ON d.device_id = p.device_id"""
