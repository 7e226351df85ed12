-- Each security's ticker and CUSIP combinations with first and last recorded date.
SELECT permno, ticker, cusip, min(date) AS first_date, max(date) AS last_date, count(*) AS records
FROM crsp_hist_codes GROUP BY permno, ticker, cusip
