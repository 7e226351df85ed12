-- Each security's dated codes filled forward column by column.
SELECT permno, date, last_value(shrcd IGNORE NULLS) OVER w AS shrcd, last_value(exchcd IGNORE NULLS) OVER w AS exchcd, last_value(primexch IGNORE NULLS) OVER w AS primexch, last_value(ticker IGNORE NULLS) OVER w AS ticker, last_value(cusip IGNORE NULLS) OVER w AS cusip
FROM crsp_hist_codes WINDOW w AS (PARTITION BY permno ORDER BY date ASC NULLS FIRST, shrcd ASC NULLS FIRST, siccd ASC NULLS FIRST, exchcd ASC NULLS FIRST, primexch ASC NULLS FIRST, ticker ASC NULLS FIRST, cusip ASC NULLS FIRST, ncusip ASC NULLS FIRST, comnam ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
