-- The quarterly accounts' 59 quarterly columns in list order.
SELECT datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txdbaq, txpq, txtq, txditcq, costat, capxy, intanq, prstkcy, aqcy, dvy, gvkey
FROM comp_quarter
