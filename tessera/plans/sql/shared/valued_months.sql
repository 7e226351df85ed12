reports AS (
  SELECT m.permno, m.month, q.ceqq,
         row_number() OVER (PARTITION BY m.permno, m.month ORDER BY q.rdq DESC, q.datadate DESC, q.ceqq DESC) AS place
  FROM (SELECT DISTINCT permno, month, gvkey FROM linked) m
  JOIN comp_quarter q ON q.gvkey = m.gvkey AND q.rdq < m.month AND NOT isnan(q.ceqq)
), valued AS (
  SELECT m.permno, m.month, m.ret, m.previous_cap AS p, r.ceqq / m.previous_cap AS bp
  FROM months m JOIN reports r ON r.permno = m.permno AND r.month = m.month AND r.place = 1
  WHERE m.previous_cap > 0 AND r.ceqq > 0
)
