-- Companies named most like securities without an accepted link; every security's name is compared with every company's.
WITH companies AS (
  SELECT gvkey, conm, list_distinct(regexp_extract_all(lower(nfc_normalize(conm)), '[\p{L}\p{Nd}]+')) AS theirs FROM comp_current_sic
), securities AS (
  SELECT permno, hcomnam, list_distinct(regexp_extract_all(lower(nfc_normalize(hcomnam)), '[\p{L}\p{Nd}]+')) AS ours FROM crsp_headings h
  WHERE NOT EXISTS (SELECT 1 FROM ccm_linking_table l WHERE l.lpermno = h.permno AND linktype IN ('LU', 'LC', 'LS'))
), counts AS (
  SELECT word, count(*) AS c FROM (SELECT unnest(theirs) AS word FROM companies) GROUP BY word
), words AS (
  SELECT permno, gvkey, hcomnam, conm, unnest(list_distinct(list_concat(ours, theirs))) AS word, ours, theirs FROM securities CROSS JOIN companies
), scored AS (
  SELECT permno, gvkey, hcomnam, conm, sum(weight) FILTER (list_contains(ours, word) AND list_contains(theirs, word)) / sum(weight) AS score
  FROM (SELECT w.*, ln(((SELECT count(*) FROM companies) + 1) / (coalesce(c, 0) + 1)) AS weight FROM words w LEFT JOIN counts USING (word))
  GROUP BY permno, gvkey, hcomnam, conm HAVING sum(weight) > 0
)
SELECT * FROM scored WHERE score >= 0.5 - 1e-9 QUALIFY score >= max(score) OVER (PARTITION BY permno) - 1e-9
