-- Monthly price rows with return and price present (NaN is missing).
SELECT * FROM crsp_monthly WHERE ret IS NOT NULL AND NOT isnan(ret) AND prc IS NOT NULL AND NOT isnan(prc)
