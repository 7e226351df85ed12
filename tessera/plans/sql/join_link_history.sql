-- Price rows mapped to every link spell covering their date.
SELECT p.*, l.gvkey, l.linkdt, l.linkenddt, l.linktype
FROM crsp_monthly p
LEFT JOIN ccm_linking_table l
  ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
