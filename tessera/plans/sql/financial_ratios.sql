-- Ratios of each security-month and linked company. The quarters announced before the month are
-- found by comparing every quarter with every month.
WITH {security_months}, quarters AS (
  SELECT gvkey, CAST(date_trunc('month', datadate) AS DATE) AS quarter, min(rdq) AS announced,
         avg(DISTINCT ceqq) FILTER (NOT isnan(ceqq)) AS ceqq, avg(DISTINCT atq) FILTER (NOT isnan(atq)) AS atq,
         avg(DISTINCT ltq) FILTER (NOT isnan(ltq)) AS ltq, avg(DISTINCT ibq) FILTER (NOT isnan(ibq)) AS ibq,
         avg(DISTINCT revtq) FILTER (NOT isnan(revtq)) AS revtq
  FROM comp_quarter GROUP BY ALL
), known AS (
  SELECT m.permno, m.month, m.cap, q.*
  FROM (SELECT DISTINCT permno, month, gvkey FROM linked) l JOIN months m USING (permno, month)
  JOIN quarters q ON q.gvkey = l.gvkey AND q.announced < m.month WHERE m.cap > 0
), latest AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY permno, month, gvkey ORDER BY quarter DESC) = 1
), years AS (
  SELECT a.permno, a.month, a.gvkey, CASE WHEN count(b.ibq) = 4 THEN sum(b.ibq) END AS ib, CASE WHEN count(b.revtq) = 4 THEN sum(b.revtq) END AS revt
  FROM latest a JOIN known b ON a.permno = b.permno AND a.month = b.month AND a.gvkey = b.gvkey
   AND b.quarter IN (a.quarter, a.quarter - INTERVAL 3 MONTH, a.quarter - INTERVAL 6 MONTH, a.quarter - INTERVAL 9 MONTH)
  GROUP BY ALL
)
SELECT permno, month, gvkey, quarter, ceqq / cap AS book_to_market, ib / cap AS earnings_yield, revt / cap AS sales_yield,
       CASE WHEN ceqq > 0 THEN ib / ceqq END AS return_on_equity, CASE WHEN atq > 0 THEN ib / atq END AS return_on_assets,
       CASE WHEN atq > 0 THEN ltq / atq END AS leverage
FROM latest JOIN years USING (permno, month, gvkey)
