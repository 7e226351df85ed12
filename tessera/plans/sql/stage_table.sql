-- The dated codes as stored.
SELECT * FROM crsp_hist_codes
