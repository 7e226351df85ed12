-- Companies with reports but no accepted link.
SELECT gvkey, count(*) AS reports FROM comp_quarter q
WHERE NOT EXISTS (SELECT 1 FROM ccm_linking_table l WHERE l.gvkey = q.gvkey AND linktype IN ('LU', 'LC', 'LS') AND lpermno IS NOT NULL)
GROUP BY gvkey
