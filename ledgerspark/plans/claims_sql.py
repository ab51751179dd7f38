"""Reference SQL (DuckDB dialect) for the cleaning, dimension and join jobs.

Each constant states, independently of the Spark code, what the job of the
same name returns when the raw tables are registered as views named
``claim_records``, ``policyholder_records`` and ``landing_lines``.  The tests
run both and compare the results as multisets.
"""

# Title case as Spark's initcap(lower(x)): upper-case the first letter of each space-separated word.
_TITLE = (
    "array_to_string(list_transform(string_split(lower({x}), ' '), "
    "lambda w: concat(upper(w[1]), w[2:])), ' ')"
)
_AMOUNT_TEXT = "trim(replace({x}, ',', ''), ' ')"
_AMOUNT = (
    "CASE WHEN regexp_full_match(" + _AMOUNT_TEXT + ", '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(" + _AMOUNT_TEXT + " AS DECIMAL(18,2)) END"
)
_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def _title(x: str) -> str:
    return _TITLE.format(x=f"trim({x}, ' ')")


NORMALIZED_CLAIMS_SQL = f"""
SELECT source_file, source_line,
       trim(claim_id, ' ') AS claim_id,
       trim(policyholder_id, ' ') AS policyholder_id,
       {_title('region')} AS region,
       CAST(NULL AS VARCHAR) AS claim_type,
       trim(claim_urgency, ' ') AS claim_priority,
       {_AMOUNT.format(x='claim_amount')} AS claim_amount,
       {_DATE.format(x='claim_date')} AS claim_date
FROM claim_records
"""

LATEST_CLAIMS_SQL = f"""
SELECT claim_id, policyholder_id, region, claim_type, claim_priority, claim_amount, claim_date
FROM ({NORMALIZED_CLAIMS_SQL}) n
QUALIFY row_number() OVER (
  PARTITION BY claim_id
  ORDER BY claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
           policyholder_id ASC NULLS LAST, region ASC NULLS LAST, claim_priority ASC NULLS LAST) = 1
"""

CLEAN_CLAIMS_SQL = f"""
SELECT * FROM ({LATEST_CLAIMS_SQL}) l
WHERE claim_id IS NOT NULL AND policyholder_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount IS NOT NULL
"""

CRITICAL_NULLS_SQL = f"""
SELECT claim_id, policyholder_id, claim_amount, claim_date,
       list_filter([
         CASE WHEN claim_amount IS NULL THEN 'claim_amount' END,
         CASE WHEN claim_date IS NULL THEN 'claim_date' END,
         CASE WHEN claim_id IS NULL THEN 'claim_id' END,
         CASE WHEN policyholder_id IS NULL THEN 'policyholder_id' END], lambda x: x IS NOT NULL) AS missing
FROM ({LATEST_CLAIMS_SQL}) l
WHERE claim_id IS NULL OR policyholder_id IS NULL OR claim_date IS NULL OR claim_amount IS NULL
"""

CONFORMED_CLAIMS_SQL = f"""
SELECT claim_id, policyholder_id, region, CAST(NULL AS VARCHAR) AS claim_type, CAST(NULL AS VARCHAR) AS claim_priority,
       {_AMOUNT.format(x='claim_amount')} AS claim_amount,
       {_DATE.format(x='claim_date')} AS claim_date
FROM claim_records
"""

CLEAN_POLICYHOLDER_ROWS_SQL = f"""
SELECT trim(policyholder_id, ' ') AS policyholder_id, trim(policyholder_name, ' ') AS policyholder_name,
       {_title('region')} AS region, source_file, source_line, extracted_at
FROM policyholder_records
WHERE trim(policyholder_id, ' ') <> ''
"""

POLICYHOLDER_DIMENSION_SQL = f"""
SELECT policyholder_id, policyholder_name, region
FROM ({CLEAN_POLICYHOLDER_ROWS_SQL}) p
QUALIFY row_number() OVER (
  PARTITION BY policyholder_id
  ORDER BY extracted_at DESC, source_line ASC, source_file ASC,
           policyholder_name ASC NULLS LAST, region ASC NULLS LAST) = 1
"""

FIRST_LOADED_POLICYHOLDERS_SQL = f"""
SELECT policyholder_id, policyholder_name, region
FROM ({CLEAN_POLICYHOLDER_ROWS_SQL}) p
QUALIFY row_number() OVER (
  PARTITION BY policyholder_id
  ORDER BY extracted_at ASC, source_line ASC, source_file ASC,
           policyholder_name ASC NULLS LAST, region ASC NULLS LAST) = 1
"""

JOINED_CLAIMS_SQL = f"""
SELECT c.policyholder_id, c.claim_id, c.region, c.claim_type, c.claim_priority, c.claim_amount, c.claim_date,
       p.policyholder_name, p.region AS policyholder_region,
       c.region = p.region AS region_matches_policyholder
FROM ({CLEAN_CLAIMS_SQL}) c
LEFT JOIN ({POLICYHOLDER_DIMENSION_SQL}) p ON c.policyholder_id = p.policyholder_id
"""

MISSING_POLICYHOLDER_CLAIMS_SQL = f"""
SELECT c.* FROM ({CLEAN_CLAIMS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({POLICYHOLDER_DIMENSION_SQL}) p WHERE p.policyholder_id = c.policyholder_id)
"""

CURRENCY_DISPLAY_SQL = f"""
SELECT claim_id, claim_amount, concat('$', format('{{:,.2f}}', claim_amount)) AS display
FROM ({CLEAN_CLAIMS_SQL}) c
"""

MD5_HASH_ID_SQL = f"""
SELECT claim_id, md5(claim_id) AS hash_id FROM ({CLEAN_CLAIMS_SQL}) c
"""

RAW_REJECTS_SQL = f"""
SELECT DISTINCT source_file, CAST(source_line AS BIGINT) AS source_line, claim_id,
       list_filter([CASE WHEN bad_amount THEN 'bad_amount' END,
                    CASE WHEN bad_date THEN 'bad_date' END], lambda x: x IS NOT NULL) AS reasons
FROM (
  SELECT source_file, source_line, claim_id,
         claim_amount IS NOT NULL AND {_AMOUNT_TEXT.format(x='claim_amount')} <> ''
           AND {_AMOUNT.format(x='claim_amount')} IS NULL AS bad_amount,
         claim_date IS NOT NULL AND {_DATE.format(x='claim_date')} IS NULL AS bad_date
  FROM claim_records) r
WHERE bad_amount OR bad_date
"""

CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, strftime(claim_date, '%Y-%m') AS claim_period, count(*) AS row_count, "
    f"CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(38, 2)) AS amount_total FROM ({sql}) GROUP BY 2"
    for stage, sql in (("loaded", NORMALIZED_CLAIMS_SQL), ("latest", LATEST_CLAIMS_SQL), ("clean", CLEAN_CLAIMS_SQL), ("gold", CLEAN_CLAIMS_SQL))
)
