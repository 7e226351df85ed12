-- Delivered lines with damaged company keys and open ends mended, and what merging makes of each.
mended_reports AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(gvkey), '[0-9]{1,5}') THEN lpad(trim(gvkey), 6, '0') ELSE trim(gvkey) END AS gvkey)
  FROM new_reports
), mended_links AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(gvkey), '[0-9]{1,5}') THEN lpad(trim(gvkey), 6, '0') ELSE trim(gvkey) END AS gvkey,
    nullif(linkenddt, DATE '9999-12-31') AS linkenddt)
  FROM new_links
), stored_rows AS (
  SELECT 'new_prices' AS "table", CAST(row(permno, date) AS VARCHAR) AS key, CAST(t AS VARCHAR) AS content
  FROM (SELECT * REPLACE (CASE WHEN NOT isnan(ret) THEN ret END AS ret) FROM crsp_monthly) t
  UNION ALL SELECT 'new_reports', CAST(row(gvkey, datadate) AS VARCHAR), CAST(t AS VARCHAR) FROM comp_quarter t
  UNION ALL SELECT 'new_links', CAST(row(gvkey, lpermno, linkdt) AS VARCHAR), CAST(t AS VARCHAR) FROM ccm_linking_table t
), delivered_rows AS (
  SELECT 'new_prices' AS "table", key, CAST(t AS VARCHAR) AS content, line, permno IS NULL OR date IS NULL OR NOT date BETWEEN DATE '1900-01-01' AND DATE '2100-12-31' AS bad
  FROM (SELECT * EXCLUDE (line) REPLACE (CASE WHEN NOT isnan(ret) THEN ret END AS ret) FROM new_prices) t
  POSITIONAL JOIN (SELECT line, CAST(row(permno, date) AS VARCHAR) AS key FROM new_prices)
  UNION ALL
  SELECT 'new_reports', key, CAST(t AS VARCHAR), line, gvkey IS NULL OR NOT regexp_full_match(gvkey, '[0-9]{6}') OR datadate IS NULL
    OR NOT datadate BETWEEN DATE '1900-01-01' AND DATE '2100-12-31' OR coalesce(NOT rdq BETWEEN DATE '1900-01-01' AND DATE '2100-12-31', FALSE)
  FROM (SELECT * EXCLUDE (line) FROM mended_reports) t
  POSITIONAL JOIN (SELECT line, CAST(row(gvkey, datadate) AS VARCHAR) AS key FROM mended_reports)
  UNION ALL
  SELECT 'new_links', key, CAST(t AS VARCHAR), line, gvkey IS NULL OR NOT regexp_full_match(gvkey, '[0-9]{6}') OR linktype IS NULL
    OR coalesce(NOT linkdt BETWEEN DATE '1900-01-01' AND DATE '2100-12-31', FALSE) OR coalesce(linkenddt < DATE '1900-01-01', FALSE) OR coalesce(linkdt > linkenddt, FALSE)
  FROM (SELECT * EXCLUDE (line) FROM mended_links) t
  POSITIONAL JOIN (SELECT line, CAST(row(gvkey, lpermno, linkdt) AS VARCHAR) AS key FROM mended_links)
), latest_lines AS (
  SELECT "table", key, max(line) AS line FROM delivered_rows WHERE NOT bad GROUP BY ALL
), judged AS (
  SELECT d."table", d.line, d.key,
    CASE WHEN d.bad THEN 'rejected' WHEN d.line < n.line THEN 'superseded' WHEN count(s.key) = 0 THEN 'new'
         WHEN bool_and(s.content = d.content) THEN 'repeat' ELSE 'correction' END AS outcome
  FROM delivered_rows d
  LEFT JOIN latest_lines n ON d."table" = n."table" AND d.key = n.key
  LEFT JOIN stored_rows s ON d."table" = s."table" AND d.key = s.key
  GROUP BY d."table", d.line, d.key, d.bad, n.line
)
