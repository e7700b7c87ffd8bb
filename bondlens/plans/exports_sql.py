"""Reference SQL of the report export (DuckDB)."""

from bondlens.plans.inspection_sql import VERDICTS_CTE

EXPORT_REPORT_SQL = "WITH" + VERDICTS_CTE + "\nSELECT * FROM verdicts WHERE code <> 0"
