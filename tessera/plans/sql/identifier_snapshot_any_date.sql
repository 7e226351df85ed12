-- Distinct ticker and CUSIP pairs recorded on 2000-06-30, CUSIP required.
SELECT DISTINCT ticker, cusip, date FROM crsp_hist_codes
WHERE date = DATE '2000-06-30' AND cusip IS NOT NULL
