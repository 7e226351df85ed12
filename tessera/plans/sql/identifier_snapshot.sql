-- Distinct ticker and CUSIP pairs recorded on 2018-12-31, CUSIP required.
SELECT DISTINCT ticker, cusip, date FROM crsp_hist_codes
WHERE date = DATE '2018-12-31' AND cusip IS NOT NULL
