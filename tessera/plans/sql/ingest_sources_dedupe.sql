-- Row and column counts of the eight staged tables after whole-row de-duplication (NaN as NULL).
SELECT 'crsp_monthly' AS "table", count(*) AS rows, CAST(14 AS INTEGER) AS columns FROM (SELECT DISTINCT permno, date, permco, cusip, hexcd, hsiccd, prc, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, retx, vol, shrout, bidlo, askhi, cfacpr FROM crsp_monthly)
UNION ALL
SELECT 'crsp_headings' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (SELECT DISTINCT hshrcd, hprimexc, begdat, enddat, permno FROM crsp_headings)
UNION ALL
SELECT 'crsp_hist_codes' AS "table", count(*) AS rows, CAST(8 AS INTEGER) AS columns FROM (SELECT DISTINCT shrcd, siccd, exchcd, primexch, permno, date, ticker, cusip FROM crsp_hist_codes)
UNION ALL
SELECT 'comp_quarter' AS "table", count(*) AS rows, CAST(59 AS INTEGER) AS columns FROM (SELECT DISTINCT datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txdbaq, txpq, txtq, txditcq, costat, capxy, intanq, prstkcy, aqcy, dvy, gvkey FROM comp_quarter)
UNION ALL
SELECT 'comp_bank_quarter' AS "table", count(*) AS rows, CAST(3 AS INTEGER) AS columns FROM (SELECT DISTINCT gvkey, dptcq, rdq FROM comp_bank_quarter)
UNION ALL
SELECT 'comp_annual' AS "table", count(*) AS rows, CAST(10 AS INTEGER) AS columns FROM (SELECT DISTINCT gvkey, datadate, sich, pstkrv, pstkl, capx, wcapch, sstk, dv, indfmt FROM comp_annual)
UNION ALL
SELECT 'ccm_linking_table' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (SELECT DISTINCT gvkey, lpermno, linkdt, linkenddt, linktype FROM ccm_linking_table)
UNION ALL
SELECT 'comp_current_sic' AS "table", count(*) AS rows, CAST(2 AS INTEGER) AS columns FROM (SELECT DISTINCT gvkey, sic FROM comp_current_sic)
