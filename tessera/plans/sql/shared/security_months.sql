linked AS (
  SELECT DISTINCT p.permno, CAST(date_trunc('month', p.date) AS DATE) AS month, p.prc, p.ret, p.shrout, l.gvkey
  FROM crsp_monthly p
  JOIN crsp_headings h ON p.permno = h.permno AND p.date BETWEEN h.begdat AND h.enddat
  JOIN ccm_linking_table l ON p.permno = l.lpermno AND l.linktype IN ('LU', 'LC', 'LS')
   AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
  WHERE p.date BETWEEN DATE '1971-01-01' AND DATE '2018-12-31' AND NOT isnan(p.ret) AND NOT isnan(p.prc)
), own AS (
  SELECT permno, month, avg(ret) AS ret, avg(abs(prc) * shrout) FILTER (NOT isnan(shrout)) AS cap
  FROM (SELECT DISTINCT permno, month, prc, ret, shrout FROM linked) GROUP BY permno, month
), months AS (
  SELECT a.*, b.cap AS previous_cap FROM own a LEFT JOIN own b ON a.permno = b.permno AND b.month = a.month - INTERVAL 1 MONTH
)
