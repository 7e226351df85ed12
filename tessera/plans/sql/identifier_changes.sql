-- Identifiers of securities recorded on both 2000-06-30 and 2018-12-31 that only one of the dates has.
WITH old AS (
  SELECT DISTINCT permno, ticker, cusip FROM crsp_hist_codes WHERE date = DATE '2000-06-30'
), new AS (
  SELECT DISTINCT permno, ticker, cusip FROM crsp_hist_codes WHERE date = DATE '2018-12-31'
)
SELECT *, 'ended' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new) WHERE permno IN (SELECT permno FROM new)
UNION ALL
SELECT *, 'started' FROM (SELECT * FROM new EXCEPT SELECT * FROM old) WHERE permno IN (SELECT permno FROM old)
