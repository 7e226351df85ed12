-- Cleaned monthly panel: exchange and status recoded, accepted links only, and the
-- quarterly columns filled forward per security, blanked in their report's
-- announcement month, then filled forward again, all in one row order.
WITH m AS (
{merged_rows}), r AS (
  SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, ret, retx, vol, shrout, bidlo, askhi, cfacpr, hshrcd, shrcd, siccd, exchcd, dptcq, datadate_annual, sich_annual, pstkrv_annual, pstkl_annual, capx_annual, wcapch_annual, sstk_annual, dv_annual, sicc, CASE primexch WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS primexch, CASE hprimexc WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS hprimexc, datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txdbaq, txpq, txtq, txditcq, CASE costat WHEN 'A' THEN 1 WHEN 'I' THEN 0 END AS costat, capxy, intanq, prstkcy, aqcy, dvy, gvkey
  FROM m WHERE linktype IN ('LU', 'LC', 'LS')
{lagged_rows}