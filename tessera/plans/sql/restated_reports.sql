-- Company quarters delivered in more than one differing version.
WITH v AS (SELECT gvkey, datadate, count(*) AS versions FROM (SELECT DISTINCT * FROM comp_quarter) GROUP BY gvkey, datadate),
     r AS (SELECT gvkey, datadate, count(*) AS rows FROM comp_quarter GROUP BY gvkey, datadate)
SELECT r.gvkey, r.datadate, r.rows, v.versions FROM r JOIN v USING (gvkey, datadate) WHERE v.versions >= 2
