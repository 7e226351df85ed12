-- Merged rows whose annual accounts end after the price date.
WITH m AS (
{merged_rows})
SELECT permno, date, gvkey, rdq, datadate_annual, indfmt_annual
FROM m WHERE datadate_annual > date
