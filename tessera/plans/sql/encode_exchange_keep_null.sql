-- Exchange letter codes; a missing letter stays missing.
SELECT permno, date, primexch,
       CAST(CASE WHEN primexch IS NULL THEN NULL WHEN primexch = 'N' THEN 1 WHEN primexch = 'A' THEN 2
                 WHEN primexch = 'Q' THEN 3 ELSE 4 END AS INTEGER) AS primexch_code
FROM crsp_hist_codes
