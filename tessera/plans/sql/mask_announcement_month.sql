-- Accepted-link merged rows with figures blanked in the announcement month (month numbers only).
WITH m AS (
{merged_rows})
SELECT permno, date, rdq, datadate, CASE WHEN month(date) = month(rdq) THEN NULL ELSE gvkey END AS gvkey, CASE WHEN month(date) = month(rdq) THEN NULL ELSE fyearq END AS fyearq, CASE WHEN month(date) = month(rdq) THEN NULL ELSE fqtr END AS fqtr, CASE WHEN month(date) = month(rdq) THEN NULL ELSE atq END AS atq, CASE WHEN month(date) = month(rdq) THEN NULL ELSE niq END AS niq, CASE WHEN month(date) = month(rdq) THEN NULL ELSE costat END AS costat
FROM m WHERE linktype IN ('LU', 'LC', 'LS')
