-- Dates on which each security's ticker first appears or changes.
WITH d AS (SELECT DISTINCT permno, date, ticker FROM crsp_hist_codes WHERE ticker IS NOT NULL),
     l AS (SELECT *, lag(ticker) OVER (PARTITION BY permno ORDER BY date, ticker) AS previous_ticker FROM d)
SELECT permno, date, ticker, previous_ticker FROM l WHERE previous_ticker IS NULL OR ticker <> previous_ticker
