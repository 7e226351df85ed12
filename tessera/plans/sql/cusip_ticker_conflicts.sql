-- CUSIPs with two or more tickers on the end date.
SELECT cusip, count(DISTINCT ticker) AS tickers FROM crsp_hist_codes
WHERE date = DATE '2018-12-31' AND cusip IS NOT NULL GROUP BY cusip HAVING count(DISTINCT ticker) >= 2
