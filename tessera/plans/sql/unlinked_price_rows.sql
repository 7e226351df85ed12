-- Merged rows without an accepted link.
WITH m AS (
{merged_rows})
SELECT permno, date, gvkey, linktype
FROM m WHERE linktype IS NULL OR linktype NOT IN ('LU', 'LC', 'LS')
