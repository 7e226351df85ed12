-- Security-months occurring more than once in the merged panel.
WITH m AS (
{merged_rows})
SELECT permno, date, count(*) AS rows
FROM m GROUP BY permno, date HAVING count(*) > 1
