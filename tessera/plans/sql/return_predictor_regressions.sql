-- Means of monthly least-squares slopes of returns on size, value and momentum. The slope on
-- each predictor is that of the return on what the other two leave unexplained of it.
WITH {security_months}, {valued_months}, momentum AS (
  SELECT t.permno, t.month, product(1 + s.ret) - 1 AS mom
  FROM months t JOIN months s ON s.permno = t.permno AND s.month BETWEEN t.month - INTERVAL 12 MONTH AND t.month - INTERVAL 2 MONTH
  GROUP BY t.permno, t.month HAVING count(*) = 11
), x AS (
  SELECT month, ret AS y, ln(p) AS a, ln(bp) AS b, mom AS c FROM valued JOIN momentum USING (permno, month)
  QUALIFY count(*) OVER (PARTITION BY month) >= 10
), ab AS (
  SELECT month, regr_slope(b, a) AS b_a, regr_intercept(b, a) AS b_0, regr_slope(c, a) AS c_a, regr_intercept(c, a) AS c_0,
         regr_slope(y, a) AS y_a, regr_intercept(y, a) AS y_0 FROM x GROUP BY month
), u AS (
  SELECT x.month, b - b_0 - b_a * a AS ub, c - c_0 - c_a * a AS uc, y - y_0 - y_a * a AS uy FROM x JOIN ab USING (month)
), bc AS (
  SELECT month, regr_slope(uc, ub) AS c_b, regr_slope(uy, ub) AS y_b FROM u GROUP BY month
), w AS (
  SELECT month, regr_slope(uy - y_b * ub, uc - c_b * ub) AS momentum FROM u JOIN bc USING (month) GROUP BY month
), f AS (
  SELECT month, momentum, y_b - momentum * c_b AS value, y_a - (y_b - momentum * c_b) * b_a - momentum * c_a AS size
  FROM ab JOIN bc USING (month) JOIN w USING (month)
), g AS (
  SELECT f.month, any_value(size) AS size, any_value(value) AS value, any_value(momentum) AS momentum,
         avg(y - size * a - value * b - momentum * c) AS intercept
  FROM f JOIN x USING (month) GROUP BY f.month
), long AS (
  SELECT unnest(['intercept', 'size', 'value', 'momentum']) AS term, unnest([intercept, size, value, momentum]) AS slope FROM g
)
SELECT t.term, count(slope) AS months, avg(slope) AS slope,
       CASE WHEN count(slope) > 1 THEN avg(slope) / (stddev_samp(slope) / sqrt(count(slope))) END AS t_stat
FROM (SELECT unnest(['intercept', 'size', 'value', 'momentum']) AS term) t LEFT JOIN long USING (term) GROUP BY t.term
