-- Link spells of the accepted kinds.
SELECT * FROM ccm_linking_table WHERE linktype IN ('LU', 'LC', 'LS')
