-- Security months held more than once, with their number of differing versions (NaN as NULL).
WITH clean AS (SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, retx, vol, shrout, bidlo, askhi, cfacpr FROM crsp_monthly),
     v AS (SELECT permno, date, count(*) AS versions FROM (SELECT DISTINCT * FROM clean) GROUP BY permno, date),
     r AS (SELECT permno, date, count(*) AS rows FROM clean GROUP BY permno, date)
SELECT r.permno, r.date, r.rows, v.versions FROM r JOIN v USING (permno, date) WHERE r.rows >= 2
