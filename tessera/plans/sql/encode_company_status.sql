-- Company status codes: active 1, inactive 0, else missing.
SELECT gvkey, datadate, costat, CAST(CASE costat WHEN 'A' THEN 1 WHEN 'I' THEN 0 END AS INTEGER) AS costat_code
FROM comp_quarter
