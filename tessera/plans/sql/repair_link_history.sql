-- The company of each security by runs of days: of the covering links the one that began last, then the smallest key.
WITH {judged_lines}, links AS (
  SELECT gvkey, lpermno, linkdt, linkenddt, linktype FROM ccm_linking_table
  WHERE CAST(row(gvkey, lpermno, linkdt) AS VARCHAR) NOT IN (SELECT key FROM judged WHERE "table" = 'new_links' AND outcome = 'correction')
  UNION ALL
  SELECT gvkey, lpermno, linkdt, linkenddt, linktype FROM mended_links
  WHERE line IN (SELECT line FROM judged WHERE "table" = 'new_links' AND outcome IN ('new', 'correction'))
), covers AS (
  SELECT DISTINCT lpermno AS permno, gvkey, coalesce(linkdt, DATE '0001-01-01') AS first, coalesce(linkenddt, DATE '9999-12-31') AS last
  FROM links WHERE lpermno IS NOT NULL AND linktype IN ('LU', 'LC', 'LS') AND first <= last
), cuts AS (
  SELECT permno, first AS day FROM covers UNION SELECT permno, last + 1 FROM covers
), pieces AS (
  SELECT permno, day, lead(day) OVER (PARTITION BY permno ORDER BY day) AS following FROM cuts
), owners AS (
  SELECT p.permno, p.day, p.following, c.gvkey
  FROM pieces p JOIN covers c ON c.permno = p.permno AND c.first <= p.day AND p.day <= c.last
  QUALIFY row_number() OVER (PARTITION BY p.permno, p.day ORDER BY c.first DESC, c.gvkey) = 1
), marked AS (
  SELECT *, coalesce(lag(gvkey) OVER w = gvkey AND lag(following) OVER w = day, FALSE) AS goes_on
  FROM owners WINDOW w AS (PARTITION BY permno ORDER BY day)
), runs AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY permno ORDER BY day) AS run FROM marked
)
SELECT permno, gvkey, nullif(CAST(min(day) AS DATE), DATE '0001-01-01') AS linkdt, nullif(CAST(max(following) - 1 AS DATE), DATE '9999-12-31') AS linkenddt
FROM runs GROUP BY permno, gvkey, run
