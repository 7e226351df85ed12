-- Slope of each security's returns on the market's over the sixty calendar months up to each of its months.
WITH {security_months}, market AS (
  SELECT month, sum(ret * previous_cap) / sum(previous_cap) AS market FROM months WHERE previous_cap > 0 GROUP BY month
)
SELECT t.permno, t.month, CAST(count(*) AS INTEGER) AS months,
       CASE WHEN max(k.market) > min(k.market) THEN regr_slope(s.ret, k.market) END AS beta
FROM months t
JOIN months s ON s.permno = t.permno AND s.month BETWEEN t.month - INTERVAL 59 MONTH AND t.month
JOIN market k ON k.month = s.month
GROUP BY t.permno, t.month HAVING count(*) >= 24
