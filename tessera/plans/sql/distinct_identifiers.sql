-- Distinct ticker, CUSIP and date combinations.
SELECT DISTINCT ticker, cusip, date FROM crsp_hist_codes
