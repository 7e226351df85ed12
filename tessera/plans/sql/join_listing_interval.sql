-- Price rows inside their listing period, with header codes.
SELECT p.*, h.begdat, h.enddat, h.hshrcd, h.hprimexc
FROM crsp_monthly p JOIN crsp_headings h
  ON p.permno = h.permno AND p.date >= h.begdat AND p.date <= h.enddat
