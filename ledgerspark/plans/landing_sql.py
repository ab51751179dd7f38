"""Reference SQL (DuckDB dialect) for the landed-file audit; see ``claims_sql``."""

LANDING_HEADER_AUDIT_SQL = """
WITH f AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN regexp_replace(line_text, '\\r$', '') END) AS first_line,
         CAST(count(*) AS BIGINT) AS line_count,
         bool_or(ends_with(line_text, chr(13))) AS crlf
  FROM landing_lines GROUP BY file_name)
SELECT file_name, first_line,
  CASE WHEN first_line = 'claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date' THEN 'ok'
       WHEN first_line = chr(65279) || 'claim_id,policyholder_id,region,claim_urgency,claim_amount,claim_date' THEN 'bom'
       WHEN len(string_split(first_line, ',')) = 6 AND NOT regexp_matches(first_line, '[0-9]') THEN 'renamed'
       ELSE 'missing' END AS status,
  line_count, crlf
FROM f
"""
