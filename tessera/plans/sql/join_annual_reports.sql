-- Annual accounts of the row's calendar year, keyed on the report's company.
SELECT p.permno, p.date, l.gvkey, q.rdq, a.datadate AS datadate_annual, a.indfmt AS indfmt_annual, a.capx AS capx_annual
FROM crsp_monthly p
LEFT JOIN ccm_linking_table l
  ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
LEFT JOIN comp_quarter q
  ON l.gvkey = q.gvkey AND year(p.date) = year(q.rdq) AND month(p.date) = month(q.rdq)
LEFT JOIN comp_annual a ON q.gvkey = a.gvkey AND year(p.date) = year(a.datadate)
