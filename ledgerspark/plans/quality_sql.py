"""Reference SQL (DuckDB dialect) for the data-quality jobs; see ``claims_sql``."""

from ledgerspark.plans.claims_sql import (
    CLEAN_CLAIMS_SQL,
    JOINED_CLAIMS_SQL,
    LATEST_CLAIMS_SQL,
    NORMALIZED_CLAIMS_SQL,
    POLICYHOLDER_DIMENSION_SQL,
)

_BAD_REGION = "(region IS NOT NULL AND upper(region) NOT IN ('EAST', 'WEST', 'NORTH', 'SOUTH'))"

# Rule order, ids, descriptions and severities of the report.
_CATALOGUE = """(VALUES
  (0, 'UNIQUENESS_CLAIM_ID', 'claim_id must be unique', 'ERROR'),
  (1, 'NOT_NULL_CLAIM_ID', 'claim_id must not be null', 'ERROR'),
  (2, 'NOT_NULL_POLICYHOLDER_ID', 'policyholder_id must not be null', 'ERROR'),
  (3, 'NOT_NULL_CLAIM_DATE', 'claim_date must not be null', 'ERROR'),
  (4, 'NOT_NULL_CLAIM_AMOUNT', 'claim_amount must not be null', 'ERROR'),
  (5, 'DOMAIN_REGION', 'region must be one of EAST, WEST, NORTH, SOUTH (any case)', 'ERROR'),
  (6, 'VALID_AMOUNT_NON_NEGATIVE', 'claim_amount must not be negative', 'ERROR'),
  (7, 'RI_CLAIMS_POLICYHOLDER', 'every claim policyholder_id must exist among clean policyholders', 'ERROR'),
  (8, 'CONSISTENCY_REGION_MATCH', 'claim region should equal the policyholder''s home region', 'WARNING')
) t(ord, rule_id, description, severity)"""


def _violations(claims_sql: str) -> str:
    return f"""
WITH c AS ({claims_sql}), p AS ({POLICYHOLDER_DIMENSION_SQL}),
j AS (SELECT c.*, p.region AS policyholder_region FROM c LEFT JOIN p USING (policyholder_id))
SELECT 'NOT_NULL_CLAIM_ID' AS rule_id, claim_id AS id FROM c WHERE claim_id IS NULL
UNION ALL SELECT 'NOT_NULL_POLICYHOLDER_ID', claim_id FROM c WHERE policyholder_id IS NULL
UNION ALL SELECT 'NOT_NULL_CLAIM_DATE', claim_id FROM c WHERE claim_date IS NULL
UNION ALL SELECT 'NOT_NULL_CLAIM_AMOUNT', claim_id FROM c WHERE claim_amount IS NULL
UNION ALL SELECT 'DOMAIN_REGION', claim_id FROM c WHERE {_BAD_REGION}
UNION ALL SELECT 'VALID_AMOUNT_NON_NEGATIVE', claim_id FROM c WHERE claim_amount < 0
UNION ALL SELECT 'CONSISTENCY_REGION_MATCH', claim_id FROM j
  WHERE region IS NOT NULL AND policyholder_region IS NOT NULL AND region <> policyholder_region
UNION ALL SELECT 'UNIQUENESS_CLAIM_ID', claim_id FROM c GROUP BY claim_id HAVING count(*) > 1
UNION ALL SELECT 'RI_CLAIMS_POLICYHOLDER', policyholder_id FROM (
  SELECT DISTINCT policyholder_id FROM c
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.policyholder_id = c.policyholder_id))
"""


def _report(claims_sql: str) -> str:
    return f"""
WITH v AS ({_violations(claims_sql)}),
n AS (SELECT rule_id, count(*) AS n FROM v GROUP BY rule_id),
s AS (SELECT rule_id, list(id ORDER BY id) AS s FROM (
        SELECT rule_id, id FROM (SELECT DISTINCT rule_id, id FROM v WHERE id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY id) <= 10) GROUP BY rule_id)
SELECT rule_id, description, severity, coalesce(n, 0) = 0 AS passed,
       CAST(coalesce(n, 0) AS BIGINT) AS failed_count, coalesce(s, []::VARCHAR[]) AS sample_ids
FROM {_CATALOGUE} LEFT JOIN n USING (rule_id) LEFT JOIN s USING (rule_id)
ORDER BY ord
"""


QUALITY_VIOLATIONS_SQL = _violations(CLEAN_CLAIMS_SQL)
QUALITY_REPORT_SQL = _report(CLEAN_CLAIMS_SQL)
NORMALIZED_QUALITY_REPORT_SQL = _report(NORMALIZED_CLAIMS_SQL)

QUALITY_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rules,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'WARNING') AS BIGINT) AS warnings
FROM ({QUALITY_REPORT_SQL}) r
"""

GATE_DECISION_SQL = f"""
SELECT errors, warnings, errors = 0 AS proceed FROM ({QUALITY_SUMMARY_SQL}) s
"""

REPEATED_CLAIM_IDS_SQL = f"""
SELECT claim_id, CAST(count(*) AS BIGINT) AS row_count FROM ({NORMALIZED_CLAIMS_SQL}) n
GROUP BY claim_id HAVING count(*) > 1
"""

NULL_CRITICAL_FIELDS_SQL = f"""
WITH n AS ({NORMALIZED_CLAIMS_SQL})
SELECT 'claim_id' AS column_name, CAST(count(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS null_rows FROM n
UNION ALL SELECT 'policyholder_id', CAST(count(*) FILTER (WHERE policyholder_id IS NULL) AS BIGINT) FROM n
UNION ALL SELECT 'claim_date', CAST(count(*) FILTER (WHERE claim_date IS NULL) AS BIGINT) FROM n
UNION ALL SELECT 'claim_amount', CAST(count(*) FILTER (WHERE claim_amount IS NULL) AS BIGINT) FROM n
"""

OUT_OF_DOMAIN_ROWS_SQL = f"""
SELECT source_file, source_line, claim_id, region FROM ({NORMALIZED_CLAIMS_SQL}) n WHERE {_BAD_REGION}
"""

NEGATIVE_AMOUNT_ROWS_SQL = f"""
SELECT source_file, source_line, claim_id, claim_amount FROM ({NORMALIZED_CLAIMS_SQL}) n WHERE claim_amount < 0
"""

MISSING_POLICYHOLDER_IDS_SQL = f"""
SELECT c.policyholder_id, CAST(count(*) AS BIGINT) AS claim_count FROM ({CLEAN_CLAIMS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({POLICYHOLDER_DIMENSION_SQL}) p WHERE p.policyholder_id = c.policyholder_id)
GROUP BY c.policyholder_id
"""

REGION_MISMATCH_CLAIMS_SQL = f"""
SELECT claim_id, policyholder_id, region, policyholder_region FROM ({JOINED_CLAIMS_SQL}) j
WHERE region IS NOT NULL AND policyholder_region IS NOT NULL AND region <> policyholder_region
"""

RULE_FAILURES_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT strftime(claim_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS rows,
    count(*) FILTER (WHERE claim_id IS NULL) AS f0, count(*) FILTER (WHERE policyholder_id IS NULL) AS f1,
    count(*) FILTER (WHERE claim_date IS NULL) AS f2, count(*) FILTER (WHERE claim_amount IS NULL) AS f3,
    count(*) FILTER (WHERE {_BAD_REGION}) AS f4, count(*) FILTER (WHERE claim_amount < 0) AS f5
  FROM ({NORMALIZED_CLAIMS_SQL}) n GROUP BY 1)
SELECT year_month, 'NOT_NULL_CLAIM_ID' AS rule_id, rows, CAST(f0 AS BIGINT) AS failed_count FROM m
UNION ALL SELECT year_month, 'NOT_NULL_POLICYHOLDER_ID', rows, CAST(f1 AS BIGINT) FROM m
UNION ALL SELECT year_month, 'NOT_NULL_CLAIM_DATE', rows, CAST(f2 AS BIGINT) FROM m
UNION ALL SELECT year_month, 'NOT_NULL_CLAIM_AMOUNT', rows, CAST(f3 AS BIGINT) FROM m
UNION ALL SELECT year_month, 'DOMAIN_REGION', rows, CAST(f4 AS BIGINT) FROM m
UNION ALL SELECT year_month, 'VALID_AMOUNT_NON_NEGATIVE', rows, CAST(f5 AS BIGINT) FROM m
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH j AS ({JOINED_CLAIMS_SQL}), p AS ({POLICYHOLDER_DIMENSION_SQL})
SELECT 'raw_claims' AS stage, CAST((SELECT count(*) FROM claim_records) AS BIGINT) AS row_count
UNION ALL SELECT 'raw_policyholders', (SELECT count(*) FROM policyholder_records)
UNION ALL SELECT 'clean_policyholders', (SELECT count(*) FROM p)
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM ({LATEST_CLAIMS_SQL}) l)
UNION ALL SELECT 'clean_claims', (SELECT count(*) FROM ({CLEAN_CLAIMS_SQL}) c)
UNION ALL SELECT 'joined', (SELECT count(*) FROM j)
UNION ALL SELECT 'unmatched', (SELECT count(*) FROM j
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.policyholder_id = j.policyholder_id))
UNION ALL SELECT 'gold', (SELECT count(*) FROM j)
"""

CLAIM_POLICYHOLDER_KEYS_SQL = f"""
SELECT n.policyholder_id,
       coalesce(bool_or(p.policyholder_id IS NOT NULL), false) AS known,
       CAST(count(*) AS BIGINT) AS claim_rows
FROM ({NORMALIZED_CLAIMS_SQL}) n LEFT JOIN ({POLICYHOLDER_DIMENSION_SQL}) p USING (policyholder_id)
GROUP BY n.policyholder_id
"""

def _grouped_report(group_sql: str, group: str) -> str:
    """The nine-rule report within each value of ``group_sql`` over normalised claims, named ``group``."""
    claims = NORMALIZED_CLAIMS_SQL.replace("SELECT source_file, source_line,", f"SELECT {group_sql} AS {group},")
    return f"""
WITH c AS ({claims}), p AS ({POLICYHOLDER_DIMENSION_SQL}),
j AS (SELECT c.*, p.region AS policyholder_region FROM c LEFT JOIN p USING (policyholder_id)),
v AS (
SELECT {group}, 'NOT_NULL_CLAIM_ID' AS rule_id, claim_id AS id FROM c WHERE claim_id IS NULL
UNION ALL SELECT {group}, 'NOT_NULL_POLICYHOLDER_ID', claim_id FROM c WHERE policyholder_id IS NULL
UNION ALL SELECT {group}, 'NOT_NULL_CLAIM_DATE', claim_id FROM c WHERE claim_date IS NULL
UNION ALL SELECT {group}, 'NOT_NULL_CLAIM_AMOUNT', claim_id FROM c WHERE claim_amount IS NULL
UNION ALL SELECT {group}, 'DOMAIN_REGION', claim_id FROM c WHERE {_BAD_REGION}
UNION ALL SELECT {group}, 'VALID_AMOUNT_NON_NEGATIVE', claim_id FROM c WHERE claim_amount < 0
UNION ALL SELECT {group}, 'CONSISTENCY_REGION_MATCH', claim_id FROM j
  WHERE region IS NOT NULL AND policyholder_region IS NOT NULL AND region <> policyholder_region
UNION ALL SELECT {group}, 'UNIQUENESS_CLAIM_ID', claim_id FROM c
  GROUP BY {group}, claim_id HAVING count(*) > 1
UNION ALL SELECT DISTINCT {group}, 'RI_CLAIMS_POLICYHOLDER', policyholder_id FROM c
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.policyholder_id = c.policyholder_id)
),
m AS (SELECT {group}, count(*) AS rows FROM c GROUP BY {group}),
n AS (SELECT {group}, rule_id, count(*) AS n FROM v GROUP BY {group}, rule_id),
s AS (SELECT {group}, rule_id, list(id ORDER BY id) AS s FROM (
        SELECT {group}, rule_id, id FROM (SELECT DISTINCT {group}, rule_id, id FROM v WHERE id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {group}, rule_id ORDER BY id) <= 10)
      GROUP BY {group}, rule_id)
SELECT m.{group}, t.rule_id, t.severity, m.rows, coalesce(n, 0) = 0 AS passed,
       CAST(coalesce(n, 0) AS BIGINT) AS failed_count, coalesce(s, []::VARCHAR[]) AS sample_ids
FROM m CROSS JOIN {_CATALOGUE}
LEFT JOIN n ON n.{group} = m.{group} AND n.rule_id = t.rule_id
LEFT JOIN s ON s.{group} = m.{group} AND s.rule_id = t.rule_id
ORDER BY m.{group}, t.ord
"""


QUALITY_TREND_BY_ARRIVAL_MONTH_SQL = _grouped_report("strftime(timezone('UTC', arrived_at), '%Y-%m')", "arrival_month")
QUALITY_BY_SOURCE_FILE_SQL = _grouped_report("source_file", "source_file")

# Each rule tolerates two failures in a hundred.
TOLERATED_RULES_SQL = f"""
WITH j AS ({JOINED_CLAIMS_SQL}),
n AS (SELECT count(*) AS all_rows, count(DISTINCT policyholder_id) + CAST(count(*) > count(policyholder_id) AS INT) AS holders,
             count(DISTINCT claim_id) + CAST(count(*) > count(claim_id) AS INT) AS claims FROM j),
r AS (
  SELECT rule_id, severity, CAST(0.02 AS DOUBLE) AS tolerance,
         CAST(CASE rule_id WHEN 'UNIQUENESS_CLAIM_ID' THEN claims WHEN 'RI_CLAIMS_POLICYHOLDER' THEN holders ELSE all_rows END AS BIGINT)
           AS checked_count, failed_count
  FROM ({QUALITY_REPORT_SQL}) q, n)
SELECT *, CASE WHEN checked_count = 0 THEN 0 ELSE failed_count / checked_count END AS failed_share,
       CASE WHEN checked_count = 0 THEN true ELSE failed_count / checked_count <= tolerance END AS passed
FROM r
"""

_FOLDED = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_ERRORS = f"levenshtein({_FOLDED.format(x='c.policyholder_id')}, {_FOLDED.format(x='d.policyholder_id')})"

UNKNOWN_POLICYHOLDER_SUGGESTIONS_SQL = f"""
WITH d AS ({POLICYHOLDER_DIMENSION_SQL}),
c AS (SELECT * FROM ({CLEAN_CLAIMS_SQL}) WHERE policyholder_id NOT IN (SELECT policyholder_id FROM d))
SELECT c.policyholder_id AS unknown_id, d.policyholder_id AS known_id, CAST({_ERRORS} AS INTEGER) AS distance,
       count(*) AS claim_count, count(*) FILTER (c.region = d.region) AS region_claims
FROM c JOIN d ON {_ERRORS} <= 1
GROUP BY 1, 2, 3
"""
