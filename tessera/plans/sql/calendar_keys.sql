-- Calendar year, month number and month start of each price row.
SELECT permno, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(date_trunc('month', date) AS DATE) AS month_start
FROM crsp_monthly
