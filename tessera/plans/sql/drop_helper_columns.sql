-- Accepted-link merged rows without helper columns.
WITH m AS (
{merged_rows})
SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, ret, retx, vol, shrout, bidlo, askhi, cfacpr, hshrcd, hprimexc, shrcd, siccd, exchcd, primexch, gvkey, datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, costat, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txtq, txpq, txdbaq, txditcq, capxy, intanq, prstkcy, aqcy, dvy, dptcq, datadate_annual, sich_annual, pstkrv_annual, pstkl_annual, capx_annual, wcapch_annual, sstk_annual, dv_annual, sicc
FROM m WHERE linktype IN ('LU', 'LC', 'LS')
