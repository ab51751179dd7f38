"""Reference SQL (DuckDB dialect) for the history and snapshot jobs; see ``claims_sql``."""

from ledgerspark.plans.claims_sql import CLEAN_POLICYHOLDER_ROWS_SQL, JOINED_CLAIMS_SQL, POLICYHOLDER_DIMENSION_SQL, _AMOUNT, _DATE, _title

_CLEAN_FROM = """
SELECT claim_id, policyholder_id, region, claim_type, claim_priority, claim_amount, claim_date FROM (
  SELECT trim(claim_id, ' ') AS claim_id, trim(policyholder_id, ' ') AS policyholder_id,
         {region} AS region, CAST(NULL AS VARCHAR) AS claim_type, trim(claim_urgency, ' ') AS claim_priority,
         {amount} AS claim_amount, {date} AS claim_date
  FROM claim_records WHERE {where}) n
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
  policyholder_id ASC NULLS LAST, region ASC NULLS LAST, claim_priority ASC NULLS LAST) = 1
"""


def _clean_where(where: str) -> str:
    inner = _CLEAN_FROM.format(
        region=_title("region"), amount=_AMOUNT.format(x="claim_amount"), date=_DATE.format(x="claim_date"), where=where
    )
    return (
        f"SELECT * FROM ({inner}) l WHERE claim_id IS NOT NULL AND policyholder_id IS NOT NULL "
        "AND claim_date IS NOT NULL AND claim_amount IS NOT NULL"
    )


CLAIMS_AS_OF_2024_SQL = _clean_where("arrived_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

LATE_AFFECTED_MONTHS_SQL = f"""
WITH o AS ({_clean_where("arrived_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'")}),
     n AS ({_clean_where("true")}),
     k AS (
       SELECT CASE WHEN o.claim_id IS NULL THEN 'added' WHEN n.claim_id IS NULL THEN 'removed'
                   WHEN (o.policyholder_id, o.region, o.claim_type, o.claim_priority, o.claim_amount, o.claim_date)
                        IS DISTINCT FROM (n.policyholder_id, n.region, n.claim_type, n.claim_priority, n.claim_amount, n.claim_date)
                   THEN 'changed' END AS kind,
              coalesce(o.claim_id, n.claim_id) AS cid,
              strftime(o.claim_date, '%Y-%m') AS om, strftime(n.claim_date, '%Y-%m') AS nm
       FROM o FULL JOIN n ON o.claim_id = n.claim_id),
     t AS (SELECT cid, kind, om AS year_month FROM k WHERE kind IS NOT NULL AND om IS NOT NULL
           UNION SELECT cid, kind, nm FROM k WHERE kind IS NOT NULL AND nm IS NOT NULL)
SELECT year_month,
  CAST(count(*) FILTER (WHERE kind = 'added') AS BIGINT) AS claims_added,
  CAST(count(*) FILTER (WHERE kind = 'removed') AS BIGINT) AS claims_removed,
  CAST(count(*) FILTER (WHERE kind = 'changed') AS BIGINT) AS claims_changed
FROM t GROUP BY year_month
"""

POLICYHOLDER_HISTORY_SQL = f"""
WITH e AS (
  SELECT policyholder_id, policyholder_name, region, extracted_at FROM ({CLEAN_POLICYHOLDER_ROWS_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY policyholder_id, extracted_at ORDER BY source_line, source_file,
                             policyholder_name NULLS LAST, region NULLS LAST) = 1),
s AS (
  SELECT *, lag(policyholder_name) OVER w AS pn, lag(region) OVER w AS pr, row_number() OVER w AS rn FROM e
  WINDOW w AS (PARTITION BY policyholder_id ORDER BY extracted_at)),
v AS (SELECT * FROM s WHERE rn = 1 OR pn IS DISTINCT FROM policyholder_name OR pr IS DISTINCT FROM region)
SELECT policyholder_id, policyholder_name, region, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY policyholder_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY policyholder_id ORDER BY extracted_at) IS NULL AS is_current
FROM v
"""

POLICYHOLDER_UPSERT_SQL = f"""
WITH r AS ({CLEAN_POLICYHOLDER_ROWS_SQL}),
latest AS (
  SELECT policyholder_id, policyholder_name, region, extracted_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' AS early FROM r
  QUALIFY row_number() OVER (PARTITION BY policyholder_id, extracted_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    ORDER BY extracted_at DESC, source_line, source_file, policyholder_name NULLS LAST, region NULLS LAST) = 1),
s AS (SELECT * FROM latest WHERE early), b AS (SELECT * FROM latest WHERE NOT early)
SELECT coalesce(b.policyholder_id, s.policyholder_id) AS policyholder_id,
       CASE WHEN b.policyholder_id IS NOT NULL THEN b.policyholder_name ELSE s.policyholder_name END AS policyholder_name,
       CASE WHEN b.policyholder_id IS NOT NULL THEN b.region ELSE s.region END AS region,
       CASE WHEN s.policyholder_id IS NULL THEN 'inserted'
            WHEN b.policyholder_id IS NOT NULL AND (b.policyholder_name, b.region) IS DISTINCT FROM (s.policyholder_name, s.region)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM s FULL JOIN b ON s.policyholder_id = b.policyholder_id
"""

POLICYHOLDER_DIMENSION_AS_OF_2024_SQL = f"""
SELECT policyholder_id, policyholder_name, region
FROM ({CLEAN_POLICYHOLDER_ROWS_SQL}) p
WHERE extracted_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
QUALIFY row_number() OVER (
  PARTITION BY policyholder_id
  ORDER BY extracted_at DESC, source_line ASC, source_file ASC,
           policyholder_name ASC NULLS LAST, region ASC NULLS LAST) = 1
"""

_ERASED_IDS = ", ".join(f"'PH_{n}'" for n in range(501, 521))
ERASURE_REPORT_SQL = f"""
WITH stored AS (
  SELECT 'raw' AS table_name, coalesce(trim(policyholder_id, ' ') IN ({_ERASED_IDS}), false) AS erased FROM policyholder_records
  UNION ALL SELECT 'dimension', policyholder_id IN ({_ERASED_IDS}) FROM ({POLICYHOLDER_DIMENSION_SQL})
  UNION ALL SELECT 'history', policyholder_id IN ({_ERASED_IDS}) FROM ({POLICYHOLDER_HISTORY_SQL}))
SELECT table_name, NULL AS claim_period, count(*) AS rows_before, count(*) FILTER (WHERE NOT erased) AS rows_after,
       count(*) FILTER (WHERE erased) AS rows_changed
FROM stored GROUP BY table_name
UNION ALL
SELECT 'gold', strftime(claim_date, '%Y-%m'), count(*), count(*),
       count(*) FILTER (WHERE policyholder_id IN ({_ERASED_IDS}) AND policyholder_name IS NOT NULL)
FROM ({JOINED_CLAIMS_SQL}) GROUP BY 2
"""
