-- Every stored monthly price row.
SELECT * FROM crsp_monthly
