-- Mean returns after earnings announcements by quintile of the surprise.
WITH {security_months}, earnings AS (
  SELECT gvkey, CAST(date_trunc('month', datadate) AS DATE) AS quarter, avg(DISTINCT ibq) FILTER (NOT isnan(ibq)) AS e, min(rdq) AS announced
  FROM comp_quarter GROUP BY ALL
), events AS (
  SELECT DISTINCT a.gvkey, a.quarter, l.lpermno AS permno, CAST(date_trunc('month', a.announced) AS DATE) AS m, a.e - b.e AS surprise
  FROM earnings a JOIN earnings b ON a.gvkey = b.gvkey AND b.quarter = a.quarter - INTERVAL 12 MONTH
  JOIN ccm_linking_table l ON l.gvkey = a.gvkey AND l.linktype IN ('LU', 'LC', 'LS')
   AND coalesce(a.announced >= l.linkdt, TRUE) AND coalesce(a.announced <= l.linkenddt, TRUE)
  WHERE a.announced IS NOT NULL AND a.e - b.e IS NOT NULL
), ranked AS (
  SELECT e.permno, e.m, 1 + (5 * (rank() OVER (PARTITION BY e.m ORDER BY e.surprise / c.cap) - 1)) // count(*) OVER (PARTITION BY e.m) AS quintile
  FROM events e JOIN months c ON c.permno = e.permno AND c.month = e.m - INTERVAL 1 MONTH AND c.cap > 0
)
SELECT CAST(quintile AS INTEGER) AS quintile, CAST(h AS INTEGER) AS horizon, count(*) AS events, avg(s.ret) AS ret
FROM ranked r CROSS JOIN range(1, 7) t(h) JOIN months s ON s.permno = r.permno AND s.month = r.m + to_months(CAST(h AS INTEGER))
GROUP BY ALL
