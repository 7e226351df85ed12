-- Each security's sample price rows numbered in the timing step's order.
SELECT permno, date, prc, ret,
       CAST(row_number() OVER (PARTITION BY permno ORDER BY date ASC NULLS FIRST, prc ASC NULLS FIRST, ret ASC NULLS FIRST,
         retx ASC NULLS FIRST, vol ASC NULLS FIRST, shrout ASC NULLS FIRST, bidlo ASC NULLS FIRST, askhi ASC NULLS FIRST,
         cfacpr ASC NULLS FIRST, cusip ASC NULLS FIRST, permco ASC NULLS FIRST, hexcd ASC NULLS FIRST, hsiccd ASC NULLS FIRST) AS INTEGER) AS row_number
FROM crsp_monthly WHERE date BETWEEN DATE '1971-01-01' AND DATE '2018-12-31' AND ret IS NOT NULL AND NOT isnan(ret) AND prc IS NOT NULL AND NOT isnan(prc)
