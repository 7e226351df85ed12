-- Sample price rows the listing join drops, with the reason.
SELECT p.permno, p.date, h.begdat, h.enddat,
       CASE WHEN h.permno IS NULL THEN 'no_header'
            WHEN h.begdat IS NULL OR h.enddat IS NULL THEN 'null_bound'
            WHEN p.date < h.begdat THEN 'before_start' ELSE 'after_end' END AS reason
FROM crsp_monthly p LEFT JOIN crsp_headings h ON p.permno = h.permno
WHERE p.date BETWEEN DATE '1971-01-01' AND DATE '2018-12-31' AND p.ret IS NOT NULL AND NOT isnan(p.ret) AND p.prc IS NOT NULL AND NOT isnan(p.prc)
  AND NOT coalesce(p.date >= h.begdat AND p.date <= h.enddat, FALSE)
