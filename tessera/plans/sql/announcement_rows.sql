-- Accepted-link merged rows on which a report matched, with their items.
WITH m AS (
{merged_rows})
SELECT permno, date, gvkey, rdq, datadate, atq, dptcq, datadate_annual, sicc
FROM m WHERE linktype IN ('LU', 'LC', 'LS') AND rdq IS NOT NULL
