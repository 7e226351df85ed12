-- Monthly market, size and value factor returns.
WITH {security_months}, {valued_months}, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY month) AS n, rank() OVER (PARTITION BY month ORDER BY p) - 1 AS kp,
         rank() OVER (PARTITION BY month ORDER BY bp) - 1 AS kb
  FROM valued
), grouped AS (
  SELECT month, 2 * kp < n AS small, CASE WHEN 10 * kb < 3 * n THEN 'growth' WHEN 10 * kb >= 7 * n THEN 'value' ELSE 'neutral' END AS style,
         sum(ret * p) / sum(p) AS r
  FROM ranked GROUP BY ALL
), factors AS (
  SELECT month,
         CASE WHEN count(*) = 6 THEN avg(r) FILTER (small) - avg(r) FILTER (NOT small) END AS smb,
         CASE WHEN count(*) FILTER (style <> 'neutral') = 4 THEN avg(r) FILTER (style = 'value') - avg(r) FILTER (style = 'growth') END AS hml
  FROM grouped GROUP BY month
)
SELECT month, count(*) AS securities, sum(ret * p) / sum(p) AS market, any_value(smb) AS smb, any_value(hml) AS hml
FROM valued JOIN factors USING (month) GROUP BY month
