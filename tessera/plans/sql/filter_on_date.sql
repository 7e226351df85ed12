-- Dated code rows recorded exactly on the end date.
SELECT * FROM crsp_hist_codes WHERE date = DATE '2018-12-31'
