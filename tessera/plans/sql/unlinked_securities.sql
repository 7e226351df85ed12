-- Securities with a header but no accepted link.
SELECT permno, permco FROM crsp_headings h
WHERE NOT EXISTS (SELECT 1 FROM ccm_linking_table l WHERE l.lpermno = h.permno AND linktype IN ('LU', 'LC', 'LS') AND lpermno IS NOT NULL)
