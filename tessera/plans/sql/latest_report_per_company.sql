-- Each company's latest period end, its row count and latest announcement.
WITH latest AS (SELECT gvkey, max(datadate) AS datadate FROM comp_quarter GROUP BY gvkey)
SELECT l.gvkey, l.datadate, count(*) AS rows_at_date, max(q.rdq) AS rdq
FROM latest l JOIN comp_quarter q ON q.gvkey = l.gvkey AND q.datadate = l.datadate
GROUP BY l.gvkey, l.datadate
