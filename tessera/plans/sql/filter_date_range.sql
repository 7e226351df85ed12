-- Monthly price rows inside the sample window.
SELECT * FROM crsp_monthly WHERE date BETWEEN DATE '1971-01-01' AND DATE '2018-12-31'
