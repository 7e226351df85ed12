-- Bank quarters announced in another month than the main report (or only one announced).
SELECT DISTINCT b.gvkey, b.datadate, b.rdq AS bank_rdq, q.rdq AS report_rdq
FROM comp_bank_quarter b JOIN comp_quarter q ON b.gvkey = q.gvkey AND b.datadate = q.datadate
WHERE date_trunc('month', b.rdq) IS DISTINCT FROM date_trunc('month', q.rdq)
