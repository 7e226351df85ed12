-- Bank deposits announced in the row's month, keyed on the report's company.
SELECT p.permno, p.date, l.gvkey, q.rdq, b.dptcq
FROM crsp_monthly p
LEFT JOIN ccm_linking_table l
  ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
LEFT JOIN comp_quarter q
  ON l.gvkey = q.gvkey AND year(p.date) = year(q.rdq) AND month(p.date) = month(q.rdq)
LEFT JOIN comp_bank_quarter b
  ON q.gvkey = b.gvkey AND year(p.date) = year(b.rdq) AND month(p.date) = month(b.rdq)
