-- Value-weighted monthly returns by decile of the previous month's market capitalisation.
WITH {security_months}, ranked AS (
  SELECT *, 1 + (10 * (rank() OVER (PARTITION BY month ORDER BY previous_cap) - 1)) // count(*) OVER (PARTITION BY month) AS decile
  FROM months WHERE previous_cap > 0
)
SELECT month, CAST(decile AS INTEGER) AS decile, count(*) AS securities, sum(previous_cap) AS cap,
       sum(ret * previous_cap) / sum(previous_cap) AS ret
FROM ranked GROUP BY month, decile
