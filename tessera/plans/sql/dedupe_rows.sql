-- Dated codes without whole-row repeats.
SELECT DISTINCT * FROM crsp_hist_codes
