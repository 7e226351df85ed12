-- Exchange letter codes; anything else, missing included, is 4.
SELECT permno, date, primexch,
       CAST(CASE primexch WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS INTEGER) AS primexch_code
FROM crsp_hist_codes
