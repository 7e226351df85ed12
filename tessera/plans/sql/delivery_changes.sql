-- Price rows that the table has more or less often once the delivered prices are merged in.
WITH {judged_lines}, steps AS (
  SELECT *, -1 AS step FROM crsp_monthly
  UNION ALL
  SELECT *, 1 FROM crsp_monthly
  WHERE CAST(row(permno, date) AS VARCHAR) NOT IN (SELECT key FROM judged WHERE "table" = 'new_prices' AND outcome = 'correction')
  UNION ALL
  SELECT * EXCLUDE (line), 1 FROM new_prices
  WHERE line IN (SELECT line FROM judged WHERE "table" = 'new_prices' AND outcome IN ('new', 'correction'))
), balances AS (
  SELECT * EXCLUDE (step), sum(step) AS balance FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (balance), CASE WHEN balance > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(balance) AS BIGINT) AS times
FROM balances WHERE balance <> 0
