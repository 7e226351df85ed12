-- Company years delivered under two or more industry formats.
SELECT gvkey, CAST(year(datadate) AS INTEGER) AS year, count(DISTINCT indfmt) AS formats, count(*) AS rows
FROM comp_annual GROUP BY gvkey, year(datadate) HAVING count(DISTINCT indfmt) >= 2
