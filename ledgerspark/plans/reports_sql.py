"""Reference SQL (DuckDB dialect) for the reporting jobs; see ``claims_sql``."""

from ledgerspark.plans.claims_sql import (
    CLEAN_CLAIMS_SQL,
    JOINED_CLAIMS_SQL,
    NORMALIZED_CLAIMS_SQL,
    POLICYHOLDER_DIMENSION_SQL,
    _AMOUNT,
    _DATE,
    _title,
)

_CLAIM_TYPE = "CASE WHEN starts_with(claim_id, 'CL') THEN 'Coinsurance' WHEN starts_with(claim_id, 'RX') THEN 'Reinsurance' ELSE 'Unknown' END"
_MONTH = "strftime(claim_date, '%Y-%m')"
_MATCHED = "(policyholder_id IN (SELECT policyholder_id FROM ({dim}) d))".format(dim=POLICYHOLDER_DIMENSION_SQL)

MONTHLY_POLICYHOLDER_TOTALS_SQL = f"""
SELECT policyholder_id, {_MONTH} AS year_month, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(count(*) AS BIGINT) AS claim_count
FROM ({JOINED_CLAIMS_SQL}) j GROUP BY 1, 2
"""

SORTED_MONTHLY_POLICYHOLDER_TOTALS_SQL = f"""
SELECT * FROM ({MONTHLY_POLICYHOLDER_TOTALS_SQL}) m ORDER BY policyholder_id, year_month
"""

CLAIMS_BY_TYPE_SQL = f"""
SELECT {_CLAIM_TYPE} AS claim_type, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1
"""

URGENCY_PAIRS_SQL = f"""
SELECT claim_priority AS sender_priority,
       CASE WHEN claim_amount > 4000.00 THEN 'Urgent' ELSE 'Normal' END AS derived_priority,
       CAST(count(*) AS BIGINT) AS claim_count
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1, 2
"""

CLAIMS_BY_SOURCE_SYSTEM_SQL = f"""
SELECT string_split(claim_id, '_')[-1] AS source_system_id, CAST(count(*) AS BIGINT) AS claim_count
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1
"""

REGION_MONTHLY_TOTALS_SQL = f"""
SELECT region, {_MONTH} AS year_month, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE claim_amount > 4000.00) AS BIGINT) AS urgent_count
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1, 2
"""

REGION_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT region, date_trunc('month', claim_date) AS mth, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(count(*) AS BIGINT) AS claim_count
  FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1, 2)
SELECT a.region, strftime(a.mth, '%Y-%m') AS year_month, a.total_amount, a.claim_count,
       b.total_amount AS prev_total_amount,
       CASE WHEN CAST(b.total_amount AS DOUBLE) <> 0
            THEN (CAST(a.total_amount AS DOUBLE) - CAST(b.total_amount AS DOUBLE)) / CAST(b.total_amount AS DOUBLE) * 100 END
         AS change_pct
FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region AND b.mth = a.mth - INTERVAL 1 MONTH
"""

POLICYHOLDER_CUMULATIVE_SQL = f"""
SELECT policyholder_id, year_month, total_amount,
  CAST(sum(total_amount) OVER w AS DECIMAL(38,2)) AS cumulative_amount,
  CAST(sum(claim_count) OVER w AS BIGINT) AS cumulative_count,
  CAST(row_number() OVER w AS INTEGER) AS month_index
FROM ({MONTHLY_POLICYHOLDER_TOTALS_SQL}) m
WINDOW w AS (PARTITION BY policyholder_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

POLICYHOLDER_PROFILE_SQL = f"""
SELECT policyholder_id, CAST(count(*) AS BIGINT) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount,
  max(claim_amount) AS max_amount, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date,
  CAST(count(DISTINCT region) AS BIGINT) AS region_count,
  CAST(count(*) FILTER (WHERE NOT region_matches_policyholder) AS BIGINT) AS mismatched_claims,
  bool_or({_MATCHED}) AS known
FROM ({JOINED_CLAIMS_SQL}) j GROUP BY policyholder_id
"""

TOP_POLICYHOLDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, policyholder_id ASC NULLS LAST) AS INTEGER) AS rank,
       policyholder_id, policyholder_name, total_amount, claim_count
FROM (SELECT policyholder_id, max(policyholder_name) AS policyholder_name,
             CAST(sum(claim_amount) AS DECIMAL(38,2)) AS total_amount, CAST(count(*) AS BIGINT) AS claim_count
      FROM ({JOINED_CLAIMS_SQL}) j GROUP BY policyholder_id) t
ORDER BY total_amount DESC, policyholder_id ASC NULLS LAST
LIMIT 10
"""

POLICYHOLDER_MISMATCH_SQL = f"""
SELECT policyholder_id, max(policyholder_region) AS policyholder_region, CAST(count(*) AS BIGINT) AS claim_count,
  CAST(count(*) FILTER (WHERE NOT region_matches_policyholder) AS BIGINT) AS mismatch_count,
  CAST(count(*) FILTER (WHERE region_matches_policyholder IS NULL) AS BIGINT) AS unknown_count
FROM ({JOINED_CLAIMS_SQL}) j WHERE {_MATCHED} GROUP BY policyholder_id
"""

CLAIM_DATE_RANGE_SQL = f"""
SELECT {_CLAIM_TYPE} AS claim_type, min(claim_date) AS min_date, max(claim_date) AS max_date,
       CAST(count(*) AS BIGINT) AS claim_count
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY 1
"""

ORPHAN_CLAIMS_MONTHLY_SQL = f"""
SELECT year_month, claims, orphan_claims, orphan_amount, orphan_ids,
       CAST(orphan_claims AS DOUBLE) / claims AS orphan_share
FROM (SELECT {_MONTH} AS year_month, CAST(count(*) AS BIGINT) AS claims,
        CAST(count(*) FILTER (WHERE NOT {_MATCHED}) AS BIGINT) AS orphan_claims,
        CAST(coalesce(sum(claim_amount) FILTER (WHERE NOT {_MATCHED}), 0) AS DECIMAL(38,2)) AS orphan_amount,
        CAST(count(DISTINCT policyholder_id) FILTER (WHERE NOT {_MATCHED}) AS BIGINT) AS orphan_ids
      FROM ({JOINED_CLAIMS_SQL}) j GROUP BY 1) t
"""

REGION_FORMS_SQL = f"""
SELECT region AS raw_region, {_title('region')} AS normalized,
       coalesce(upper({_title('region')}) IN ('EAST', 'WEST', 'NORTH', 'SOUTH'), false) AS allowed,
       CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT region FROM claim_records UNION ALL SELECT region FROM policyholder_records) r
WHERE region IS NOT NULL GROUP BY region
"""

AMOUNT_FORMS_SQL = f"""
SELECT claim_amount AS raw_amount, {_AMOUNT.format(x='claim_amount')} AS amount,
       trim(replace(claim_amount, ',', ''), ' ') <> '' AND ({_AMOUNT.format(x='claim_amount')}) IS NULL AS malformed
FROM (SELECT DISTINCT claim_amount FROM claim_records WHERE claim_amount IS NOT NULL) a
"""

DATE_FORMS_SQL = f"""
SELECT claim_date AS raw_date, {_DATE.format(x='claim_date')} AS claim_date,
       ({_DATE.format(x='claim_date')}) IS NULL AS malformed
FROM (SELECT DISTINCT claim_date FROM claim_records WHERE claim_date IS NOT NULL) d
"""

ARRIVAL_LAG_SQL = f"""
SELECT strftime(a, '%Y-%m') AS arrival_month, CAST(count(*) AS BIGINT) AS row_count,
  CAST(max(a - d) AS INTEGER) AS max_lag_days,
  CAST(count(*) FILTER (WHERE a - d > 7) AS BIGINT) AS late_7,
  CAST(count(*) FILTER (WHERE a - d > 90) AS BIGINT) AS late_90,
  CAST(count(*) FILTER (WHERE a - d > 365) AS BIGINT) AS late_365
FROM (SELECT {_DATE.format(x='claim_date')} AS d, CAST(timezone('UTC', arrived_at) AS DATE) AS a FROM claim_records) r
WHERE d IS NOT NULL GROUP BY 1
"""

REPEATED_FILE_LINES_SQL = """
SELECT source_file, source_line, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (claim_id, policyholder_id, region, claim_urgency, claim_amount, claim_date, arrived_at)) = 1 AS identical
FROM claim_records GROUP BY source_file, source_line HAVING count(*) > 1
"""

_NORMALIZED_WITH_ARRIVAL = NORMALIZED_CLAIMS_SQL.replace(
    "SELECT source_file, source_line,", "SELECT source_file, source_line, arrived_at,"
)

CLAIM_VERSIONS_SQL = f"""
SELECT claim_id, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT (policyholder_id, region, claim_priority, claim_amount, claim_date)) AS BIGINT) AS distinct_versions,
  CAST(count(DISTINCT claim_amount) AS BIGINT) AS amount_values,
  CAST(count(DISTINCT claim_date) AS BIGINT) AS date_values,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ({_NORMALIZED_WITH_ARRIVAL}) n
WHERE claim_id IS NOT NULL GROUP BY claim_id
"""

_PROFILED_COLUMNS = (
    "claim_id", "policyholder_id", "region", "claim_urgency", "claim_amount", "claim_date",
    "source_file", "source_line", "arrived_at",
)

CLAIM_RECORDS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM claim_records"
    for c in _PROFILED_COLUMNS
)

DOUBLE_CLAIMS_SQL = f"""
WITH c AS (
  SELECT *, coalesce(claim_date - lag(claim_date) OVER w > 30, true) AS starts FROM ({CLEAN_CLAIMS_SQL}) x WHERE policyholder_id <> ''
  WINDOW w AS (PARTITION BY policyholder_id, claim_amount ORDER BY claim_date, claim_id)),
g AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY policyholder_id, claim_amount ORDER BY claim_date, claim_id) AS run FROM c)
SELECT claim_id, policyholder_id, claim_amount, claim_date,
       min(claim_id) OVER (PARTITION BY policyholder_id, claim_amount, run) AS group_id,
       count(*) OVER (PARTITION BY policyholder_id, claim_amount, run) AS group_size
FROM g QUALIFY group_size > 1
"""
