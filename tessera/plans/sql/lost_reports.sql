-- Announced reports that reach no merged price row.
WITH m AS (
{merged_rows}), reached AS (SELECT DISTINCT gvkey, CAST(date_trunc('month', date) AS DATE) AS mo FROM m WHERE gvkey IS NOT NULL)
SELECT DISTINCT q.gvkey, q.datadate, q.rdq FROM comp_quarter q
WHERE q.rdq IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM reached r WHERE r.gvkey = q.gvkey AND r.mo = CAST(date_trunc('month', q.rdq) AS DATE))
