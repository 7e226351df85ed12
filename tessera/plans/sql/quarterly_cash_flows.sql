-- Cash flow items per single quarter and over the four quarters up to it.
WITH q AS (
  SELECT gvkey, fyearq, fqtr, 4 * fyearq + fqtr AS k, avg(DISTINCT capxy) FILTER (NOT isnan(capxy)) AS capx,
         avg(DISTINCT prstkcy) FILTER (NOT isnan(prstkcy)) AS prstkc, avg(DISTINCT aqcy) FILTER (NOT isnan(aqcy)) AS aqc,
         avg(DISTINCT dvy) FILTER (NOT isnan(dvy)) AS dv
  FROM comp_quarter WHERE fyearq IS NOT NULL AND fqtr BETWEEN 1 AND 4 GROUP BY ALL
), s AS (
  SELECT a.gvkey, a.fyearq, a.fqtr, a.k, a.capx - CASE a.fqtr WHEN 1 THEN 0 ELSE b.capx END AS capx,
         a.prstkc - CASE a.fqtr WHEN 1 THEN 0 ELSE b.prstkc END AS prstkc, a.aqc - CASE a.fqtr WHEN 1 THEN 0 ELSE b.aqc END AS aqc,
         a.dv - CASE a.fqtr WHEN 1 THEN 0 ELSE b.dv END AS dv
  FROM q a LEFT JOIN q b ON a.gvkey = b.gvkey AND b.k = a.k - 1
)
SELECT a.gvkey, a.fyearq, a.fqtr,
       any_value(a.capx) AS capx_quarter, CASE count(b.capx) WHEN 4 THEN sum(b.capx) END AS capx_year,
       any_value(a.prstkc) AS prstkc_quarter, CASE count(b.prstkc) WHEN 4 THEN sum(b.prstkc) END AS prstkc_year,
       any_value(a.aqc) AS aqc_quarter, CASE count(b.aqc) WHEN 4 THEN sum(b.aqc) END AS aqc_year,
       any_value(a.dv) AS dv_quarter, CASE count(b.dv) WHEN 4 THEN sum(b.dv) END AS dv_year
FROM s a JOIN s b ON a.gvkey = b.gvkey AND b.k BETWEEN a.k - 3 AND a.k
GROUP BY a.gvkey, a.fyearq, a.fqtr
