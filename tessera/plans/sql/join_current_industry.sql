-- The report company's current industry code.
SELECT p.permno, p.date, l.gvkey, q.rdq, c.sic AS sicc
FROM crsp_monthly p
LEFT JOIN ccm_linking_table l
  ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
LEFT JOIN comp_quarter q
  ON l.gvkey = q.gvkey AND year(p.date) = year(q.rdq) AND month(p.date) = month(q.rdq)
LEFT JOIN comp_current_sic c ON q.gvkey = c.gvkey
