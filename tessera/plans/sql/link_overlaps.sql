-- Pairs of one security's accepted spells whose validity periods overlap.
WITH acc AS (
  SELECT *, row_number() OVER (PARTITION BY lpermno ORDER BY linkdt ASC NULLS FIRST, gvkey ASC NULLS FIRST,
         linkenddt ASC NULLS LAST, lpermco ASC NULLS FIRST, linkprim ASC NULLS FIRST, liid ASC NULLS FIRST,
         linktype ASC NULLS FIRST) AS rn
  FROM ccm_linking_table WHERE linktype IN ('LU', 'LC', 'LS') AND lpermno IS NOT NULL
)
SELECT a.lpermno, a.gvkey AS first_gvkey, b.gvkey AS second_gvkey,
       CASE WHEN a.linkdt IS NULL THEN b.linkdt WHEN b.linkdt IS NULL THEN a.linkdt ELSE greatest(a.linkdt, b.linkdt) END AS overlap_start,
       CASE WHEN a.linkenddt IS NULL THEN b.linkenddt WHEN b.linkenddt IS NULL THEN a.linkenddt ELSE least(a.linkenddt, b.linkenddt) END AS overlap_end
FROM acc a JOIN acc b ON a.lpermno = b.lpermno AND a.rn < b.rn
WHERE coalesce(a.linkdt <= b.linkenddt, TRUE) AND coalesce(b.linkdt <= a.linkenddt, TRUE)
  AND coalesce(a.linkdt <= a.linkenddt, TRUE) AND coalesce(b.linkdt <= b.linkenddt, TRUE)
