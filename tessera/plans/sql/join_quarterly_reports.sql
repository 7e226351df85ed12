-- Linked price rows with the reports announced in their month.
SELECT p.permno, p.date, p.ret, p.prc, l.gvkey, q.datadate, q.fyearq, q.fqtr, q.rdq, q.atq, q.niq, q.costat
FROM crsp_monthly p
LEFT JOIN ccm_linking_table l
  ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
LEFT JOIN comp_quarter q
  ON l.gvkey = q.gvkey AND year(p.date) = year(q.rdq) AND month(p.date) = month(q.rdq)
