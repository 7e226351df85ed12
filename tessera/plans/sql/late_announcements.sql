-- Reports announced more than a year after their quarter end.
SELECT DISTINCT gvkey, datadate, rdq, CAST(rdq - datadate AS INTEGER) AS days_late
FROM comp_quarter WHERE rdq IS NOT NULL AND rdq - datadate > 365
