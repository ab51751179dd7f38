"""Reference SQL (DuckDB dialect) for the jobs on claim versions; see ``claims_sql``."""

from ledgerspark.plans.claims_sql import _AMOUNT, _AMOUNT_TEXT, _DATE, CLEAN_CLAIMS_SQL, LATEST_CLAIMS_SQL, NORMALIZED_CLAIMS_SQL
from ledgerspark.plans.history_sql import POLICYHOLDER_HISTORY_SQL

CLAIM_LINE_OUTCOMES_SQL = f"""
WITH lines AS (
  SELECT *, count(*) OVER (PARTITION BY source_file, source_line) AS copies FROM ({NORMALIZED_CLAIMS_SQL}) n
  QUALIFY row_number() OVER (PARTITION BY source_file, source_line
    ORDER BY claim_id NULLS FIRST, policyholder_id NULLS FIRST, region NULLS FIRST, claim_priority NULLS FIRST,
             claim_amount NULLS FIRST, claim_date NULLS FIRST) = 1)
SELECT n.source_file, n.source_line, n.claim_id, n.copies,
  CASE WHEN n.claim_id IS NULL THEN 'no_claim_id'
       WHEN (n.policyholder_id, n.region, n.claim_priority, n.claim_amount, n.claim_date)
            IS DISTINCT FROM (w.policyholder_id, w.region, w.claim_priority, w.claim_amount, w.claim_date) THEN 'superseded'
       WHEN w.policyholder_id IS NULL OR w.claim_date IS NULL OR w.claim_amount IS NULL THEN 'incomplete'
       ELSE 'kept' END AS outcome
FROM lines n LEFT JOIN ({LATEST_CLAIMS_SQL}) w ON n.claim_id = w.claim_id
"""

REGION_AT_LOSS_SQL = f"""
WITH h AS ({POLICYHOLDER_HISTORY_SQL}), c AS ({CLEAN_CLAIMS_SQL})
SELECT c.claim_id, c.policyholder_id, c.claim_date, c.region, a.policyholder_id IS NOT NULL AS known_at_loss,
       a.region AS region_at_loss, n.region AS region_now,
       c.region = a.region AS matches_at_loss, c.region = n.region AS matches_now
FROM c
LEFT JOIN h a ON a.policyholder_id = c.policyholder_id AND a.valid_from <= CAST(c.claim_date AS TIMESTAMPTZ)
  AND (a.valid_to IS NULL OR a.valid_to > CAST(c.claim_date AS TIMESTAMPTZ))
LEFT JOIN h n ON n.policyholder_id = c.policyholder_id AND n.is_current
"""

# Recomputes the clean claims once per month with arrivals.
LOSS_DEVELOPMENT_SQL = f"""
WITH arrivals AS (SELECT source_file, source_line, min(arrived_at) AS arrived_at FROM claim_records GROUP BY ALL),
rows AS (
  SELECT n.*, date_trunc('month', r.arrived_at) AS arrived FROM ({NORMALIZED_CLAIMS_SQL}) n
  JOIN arrivals r ON r.source_file IS NOT DISTINCT FROM n.source_file AND r.source_line IS NOT DISTINCT FROM n.source_line
  WHERE r.arrived_at IS NOT NULL),
known AS (
  SELECT m.arrived AS valued, rows.* FROM (SELECT DISTINCT arrived FROM rows) m JOIN rows ON rows.arrived <= m.arrived
  QUALIFY row_number() OVER (PARTITION BY m.arrived, claim_id
    ORDER BY claim_date DESC NULLS LAST, claim_amount DESC NULLS LAST,
             policyholder_id NULLS LAST, region NULLS LAST, claim_priority NULLS LAST) = 1)
SELECT strftime(claim_date, '%Y-%m') AS loss_month, strftime(valued, '%Y-%m') AS valuation_month,
       CAST(date_diff('month', date_trunc('month', claim_date), CAST(valued AS DATE)) AS INT) AS development_months,
       count(*) AS claim_count, sum(claim_amount) AS incurred_amount
FROM known
WHERE claim_id IS NOT NULL AND policyholder_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount IS NOT NULL
GROUP BY ALL
"""

# Reads every cell of the chain ladder from the development table above.
LOSS_RESERVE_SQL = f"""
WITH t AS (SELECT CAST(loss_month || '-01' AS DATE) AS loss, CAST(valuation_month || '-01' AS DATE) AS valued, claim_count, incurred_amount
           FROM ({LOSS_DEVELOPMENT_SQL})),
arrivals AS (SELECT DISTINCT CAST(date_trunc('month', arrived_at) AS DATE) AS month FROM claim_records WHERE arrived_at IS NOT NULL),
span AS (SELECT min(month) AS f, max(month) AS n FROM arrivals),
cells AS (
  SELECT CAST(l.loss AS DATE) AS loss, d.d, (SELECT max(month) FROM arrivals WHERE month <= l.loss + to_months(CAST(d.d AS INT))) AS valued
  FROM span, (SELECT unnest(generate_series(f, n, INTERVAL 1 MONTH)) AS loss FROM span) l, range(25) d(d)
  WHERE l.loss + to_months(CAST(d.d AS INT)) <= n),
known AS (SELECT c.loss, c.d, coalesce(t.incurred_amount, 0) AS amount FROM cells c LEFT JOIN t ON t.loss = c.loss AND t.valued = c.valued),
sums AS (SELECT a.d, sum(b.amount) AS later, sum(a.amount) AS sooner FROM known a JOIN known b ON a.loss = b.loss AND b.d = a.d + 1 GROUP BY a.d),
factors AS (
  SELECT r.d, CASE WHEN sooner > 0 THEN CAST(later AS DOUBLE) / CAST(sooner AS DOUBLE) ELSE 1 END AS factor
  FROM range(24) r(d) LEFT JOIN sums ON sums.d = r.d),
recent AS (
  SELECT loss, date_diff('month', loss, n) AS age, incurred_amount FROM t, span WHERE valued = n AND date_diff('month', loss, n) BETWEEN 0 AND 23),
final AS (SELECT loss, age, incurred_amount, product(factor) AS factor FROM recent JOIN factors ON d >= age GROUP BY ALL)
SELECT strftime(loss, '%Y-%m') AS loss_month, CAST(age AS INT) AS development_months, incurred_amount AS known_amount, factor AS factor_to_final,
       CAST(incurred_amount AS DOUBLE) * factor AS final_amount,
       CAST(incurred_amount AS DOUBLE) * factor - CAST(incurred_amount AS DOUBLE) AS reserve
FROM final
"""

_REPAIRED_DATE = "regexp_replace(trim(claim_date, ' '), 'T.*', '', 's')"
_REPAIRED_CLAIMS_SQL = f"""
SELECT * REPLACE (
  CASE WHEN {_AMOUNT.format(x="claim_amount")} IS NULL AND {_AMOUNT_TEXT.format(x="claim_amount")} <> ''
       THEN replace(replace(claim_amount, '$', ''), ' ', '') ELSE claim_amount END AS claim_amount,
  CASE WHEN {_DATE.format(x="claim_date")} IS NOT NULL THEN claim_date
       WHEN regexp_full_match({_REPAIRED_DATE}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN concat(split_part({_REPAIRED_DATE}, '/', 3), '-', lpad(split_part({_REPAIRED_DATE}, '/', 2), 2, '0'), '-',
                   lpad(split_part({_REPAIRED_DATE}, '/', 1), 2, '0'))
       WHEN regexp_full_match({_REPAIRED_DATE}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
       THEN concat(split_part({_REPAIRED_DATE}, '-', 1), '-', lpad(split_part({_REPAIRED_DATE}, '-', 2), 2, '0'), '-',
                   lpad(split_part({_REPAIRED_DATE}, '-', 3), 2, '0'))
       END AS claim_date)
FROM claim_records
"""

REPAIRED_CLAIMS_SQL = f"""
WITH repaired AS ({_REPAIRED_CLAIMS_SQL}), b AS ({CLEAN_CLAIMS_SQL}), a AS ({CLEAN_CLAIMS_SQL.replace("FROM claim_records", "FROM repaired")})
SELECT coalesce(a.claim_id, b.claim_id) AS claim_id,
       CASE WHEN b.claim_id IS NULL THEN 'recovered' WHEN a.claim_id IS NULL THEN 'lost' ELSE 'changed' END AS change,
       b.claim_amount AS amount_before, a.claim_amount AS amount_after, b.claim_date AS date_before, a.claim_date AS date_after
FROM b FULL JOIN a ON a.claim_id = b.claim_id
WHERE (a.claim_id, a.policyholder_id, a.region, a.claim_priority, a.claim_amount, a.claim_date)
      IS DISTINCT FROM (b.claim_id, b.policyholder_id, b.region, b.claim_priority, b.claim_amount, b.claim_date)
"""
