"""Reference SQL of the BOM queries (DuckDB), over ``bom_rows`` and ``materials``."""

_UPNS = ("'731200000011', '731200000013', '731200000017', '6-8800B3171ZK', '731200000019', "
         "'731200000023', '6-880002219ZK', '731200000029', 'T5300000041G'")

BOM_MATERIALS_SQL = """
SELECT b.id, b.steps, b.replace_cpn, b.upn, b.source, b.name, b.spec, b.unit, b.qty, b.waste,
       b.position, b.status, b.toplimit, b.id1, coalesce(b.mdate, m.mdate) AS mdate,
       coalesce(m.muser, b.muser) AS muser, b.is_do, b.remarks, b.version, b.op_code, b.series_code,
       m.part_code, m.part_name, m.part_spec, m.type, m.type2, m.pixel, m.process_spec
FROM bom_rows b JOIN materials m ON b.id = m.part_code"""

FILTER_BOM_SQL = f"""
SELECT * FROM ({BOM_MATERIALS_SQL})
WHERE upn IN ({_UPNS}) AND is_do = 1 AND replace_cpn = '主料'
  AND part_spec <> '' AND strlen(part_spec) = length(part_spec)"""

SYNC_BOM_EXTRACT_SQL = f"""
SELECT DISTINCT id AS ID, upn AS UPN, steps AS STEPS, replace_cpn AS REPLACE_CPN, source AS SOURCE,
       name AS NAME, spec AS SPEC, unit AS UNIT, qty AS QTY, waste AS WASTE, position AS POSITION,
       status AS BOM_STATUS, toplimit AS TOPLIMIT, id1 AS ID1, mdate AS MDATE, muser AS MUSER,
       is_do AS IS_DO, remarks AS REMARKS, version AS VERSION, op_code AS OP_CODE,
       series_code AS SERIES_CODE, part_code AS PART_CODE, part_name AS PART_NAME,
       part_spec AS PART_SPEC, type AS TYPE, type2 AS TYPE2, pixel AS PIXEL,
       process_spec AS PROCESS_SPEC, '20260316000000' AS UPDATE_TIME
FROM ({FILTER_BOM_SQL})"""

BOM_EXTRACT_AS_TEXT_SQL = f"""
SELECT ID, UPN, STEPS, REPLACE_CPN, SOURCE, NAME, SPEC, UNIT, CAST(QTY AS VARCHAR) AS QTY,
       CAST(WASTE AS VARCHAR) AS WASTE, POSITION, BOM_STATUS, CAST(TOPLIMIT AS VARCHAR) AS TOPLIMIT, ID1,
       strftime(timezone('UTC', MDATE), '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN epoch_us(MDATE) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(epoch_us(MDATE) % 1000000 AS VARCHAR), 6, '0'), '0') END
         AS MDATE,
       MUSER, CAST(IS_DO AS VARCHAR) AS IS_DO, REMARKS, VERSION, OP_CODE, SERIES_CODE, PART_CODE,
       PART_NAME, PART_SPEC, TYPE, TYPE2, PIXEL, PROCESS_SPEC, UPDATE_TIME
FROM ({SYNC_BOM_EXTRACT_SQL})"""

BOM_MISSING_MATERIALS_SQL = f"""
SELECT upn, id, count(*) AS rows FROM bom_rows
WHERE upn IN ({_UPNS}) AND is_do = 1 AND id NOT IN (SELECT part_code FROM materials)
GROUP BY ALL"""
