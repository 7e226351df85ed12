-- Cleaned panel, every quarterly column masked: exchange and status recoded, accepted links only, and the
-- quarterly columns filled forward per security, blanked in their report's
-- announcement month, then filled forward again, all in one row order.
WITH m AS (
{merged_rows}), r AS (
  SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, ret, retx, vol, shrout, bidlo, askhi, cfacpr, hshrcd, shrcd, siccd, exchcd, dptcq, datadate_annual, sich_annual, pstkrv_annual, pstkl_annual, capx_annual, wcapch_annual, sstk_annual, dv_annual, sicc, CASE primexch WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS primexch, CASE hprimexc WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS hprimexc, datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txdbaq, txpq, txtq, txditcq, CASE costat WHEN 'A' THEN 1 WHEN 'I' THEN 0 END AS costat, capxy, intanq, prstkcy, aqcy, dvy, gvkey
  FROM m WHERE linktype IN ('LU', 'LC', 'LS')
), f1 AS (
  SELECT *, last_value(datadate IGNORE NULLS) OVER w AS f_datadate, last_value(fyearq IGNORE NULLS) OVER w AS f_fyearq, last_value(fqtr IGNORE NULLS) OVER w AS f_fqtr, last_value(rdq IGNORE NULLS) OVER w AS f_rdq, last_value(atq IGNORE NULLS) OVER w AS f_atq, last_value(aul3q IGNORE NULLS) OVER w AS f_aul3q, last_value(aol2q IGNORE NULLS) OVER w AS f_aol2q, last_value(capr1q IGNORE NULLS) OVER w AS f_capr1q, last_value(seqq IGNORE NULLS) OVER w AS f_seqq, last_value(ceqq IGNORE NULLS) OVER w AS f_ceqq, last_value(chq IGNORE NULLS) OVER w AS f_chq, last_value(cheq IGNORE NULLS) OVER w AS f_cheq, last_value(ltq IGNORE NULLS) OVER w AS f_ltq, last_value(deracq IGNORE NULLS) OVER w AS f_deracq, last_value(deraltq IGNORE NULLS) OVER w AS f_deraltq, last_value(derlcq IGNORE NULLS) OVER w AS f_derlcq, last_value(derlltq IGNORE NULLS) OVER w AS f_derlltq, last_value(derhedglq IGNORE NULLS) OVER w AS f_derhedglq, last_value(dlcq IGNORE NULLS) OVER w AS f_dlcq, last_value(dlttq IGNORE NULLS) OVER w AS f_dlttq, last_value(dvpq IGNORE NULLS) OVER w AS f_dvpq, last_value(prcraq IGNORE NULLS) OVER w AS f_prcraq, last_value(cshopq IGNORE NULLS) OVER w AS f_cshopq, last_value(cshoq IGNORE NULLS) OVER w AS f_cshoq, last_value(mkvaltq IGNORE NULLS) OVER w AS f_mkvaltq, last_value(epspiq IGNORE NULLS) OVER w AS f_epspiq, last_value(epspxq IGNORE NULLS) OVER w AS f_epspxq, last_value(epsf12 IGNORE NULLS) OVER w AS f_epsf12, last_value(gdwlq IGNORE NULLS) OVER w AS f_gdwlq, last_value(pstkq IGNORE NULLS) OVER w AS f_pstkq, last_value(dvpspq IGNORE NULLS) OVER w AS f_dvpspq, last_value(pstkrq IGNORE NULLS) OVER w AS f_pstkrq, last_value(oibdpq IGNORE NULLS) OVER w AS f_oibdpq, last_value(oiadpq IGNORE NULLS) OVER w AS f_oiadpq, last_value(nopiq IGNORE NULLS) OVER w AS f_nopiq, last_value(dpq IGNORE NULLS) OVER w AS f_dpq, last_value(niq IGNORE NULLS) OVER w AS f_niq, last_value(piq IGNORE NULLS) OVER w AS f_piq, last_value(ibq IGNORE NULLS) OVER w AS f_ibq, last_value(nimq IGNORE NULLS) OVER w AS f_nimq, last_value(niitq IGNORE NULLS) OVER w AS f_niitq, last_value(xintq IGNORE NULLS) OVER w AS f_xintq, last_value(revtq IGNORE NULLS) OVER w AS f_revtq, last_value(cogsq IGNORE NULLS) OVER w AS f_cogsq, last_value(xsgaq IGNORE NULLS) OVER w AS f_xsgaq, last_value(tieq IGNORE NULLS) OVER w AS f_tieq, last_value(tiiq IGNORE NULLS) OVER w AS f_tiiq, last_value(txdiq IGNORE NULLS) OVER w AS f_txdiq, last_value(txdbaq IGNORE NULLS) OVER w AS f_txdbaq, last_value(txpq IGNORE NULLS) OVER w AS f_txpq, last_value(txtq IGNORE NULLS) OVER w AS f_txtq, last_value(txditcq IGNORE NULLS) OVER w AS f_txditcq, last_value(costat IGNORE NULLS) OVER w AS f_costat, last_value(capxy IGNORE NULLS) OVER w AS f_capxy, last_value(intanq IGNORE NULLS) OVER w AS f_intanq, last_value(prstkcy IGNORE NULLS) OVER w AS f_prstkcy, last_value(aqcy IGNORE NULLS) OVER w AS f_aqcy, last_value(dvy IGNORE NULLS) OVER w AS f_dvy, last_value(gvkey IGNORE NULLS) OVER w AS f_gvkey
  FROM r WINDOW w AS (PARTITION BY permno ORDER BY date ASC NULLS FIRST, gvkey ASC NULLS FIRST, rdq ASC NULLS FIRST, datadate ASC NULLS FIRST, fyearq ASC NULLS FIRST, fqtr ASC NULLS FIRST, atq ASC NULLS FIRST, aul3q ASC NULLS FIRST, aol2q ASC NULLS FIRST, capr1q ASC NULLS FIRST, seqq ASC NULLS FIRST, ceqq ASC NULLS FIRST, chq ASC NULLS FIRST, cheq ASC NULLS FIRST, ltq ASC NULLS FIRST, deracq ASC NULLS FIRST, deraltq ASC NULLS FIRST, derlcq ASC NULLS FIRST, derlltq ASC NULLS FIRST, derhedglq ASC NULLS FIRST, dlcq ASC NULLS FIRST, dlttq ASC NULLS FIRST, dvpq ASC NULLS FIRST, prcraq ASC NULLS FIRST, cshopq ASC NULLS FIRST, cshoq ASC NULLS FIRST, mkvaltq ASC NULLS FIRST, epspiq ASC NULLS FIRST, epspxq ASC NULLS FIRST, epsf12 ASC NULLS FIRST, gdwlq ASC NULLS FIRST, pstkq ASC NULLS FIRST, dvpspq ASC NULLS FIRST, pstkrq ASC NULLS FIRST, oibdpq ASC NULLS FIRST, oiadpq ASC NULLS FIRST, nopiq ASC NULLS FIRST, dpq ASC NULLS FIRST, niq ASC NULLS FIRST, piq ASC NULLS FIRST, ibq ASC NULLS FIRST, nimq ASC NULLS FIRST, niitq ASC NULLS FIRST, xintq ASC NULLS FIRST, revtq ASC NULLS FIRST, cogsq ASC NULLS FIRST, xsgaq ASC NULLS FIRST, tieq ASC NULLS FIRST, tiiq ASC NULLS FIRST, txdiq ASC NULLS FIRST, txdbaq ASC NULLS FIRST, txpq ASC NULLS FIRST, txtq ASC NULLS FIRST, txditcq ASC NULLS FIRST, costat ASC NULLS FIRST, capxy ASC NULLS FIRST, intanq ASC NULLS FIRST, prstkcy ASC NULLS FIRST, aqcy ASC NULLS FIRST, dvy ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m1 AS (
  SELECT *, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_datadate END AS g_datadate, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_fyearq END AS g_fyearq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_fqtr END AS g_fqtr, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_rdq END AS g_rdq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_atq END AS g_atq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_aul3q END AS g_aul3q, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_aol2q END AS g_aol2q, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_capr1q END AS g_capr1q, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_seqq END AS g_seqq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_ceqq END AS g_ceqq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_chq END AS g_chq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_cheq END AS g_cheq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_ltq END AS g_ltq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_deracq END AS g_deracq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_deraltq END AS g_deraltq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_derlcq END AS g_derlcq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_derlltq END AS g_derlltq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_derhedglq END AS g_derhedglq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dlcq END AS g_dlcq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dlttq END AS g_dlttq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dvpq END AS g_dvpq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_prcraq END AS g_prcraq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_cshopq END AS g_cshopq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_cshoq END AS g_cshoq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_mkvaltq END AS g_mkvaltq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_epspiq END AS g_epspiq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_epspxq END AS g_epspxq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_epsf12 END AS g_epsf12, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_gdwlq END AS g_gdwlq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_pstkq END AS g_pstkq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dvpspq END AS g_dvpspq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_pstkrq END AS g_pstkrq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_oibdpq END AS g_oibdpq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_oiadpq END AS g_oiadpq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_nopiq END AS g_nopiq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dpq END AS g_dpq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_niq END AS g_niq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_piq END AS g_piq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_ibq END AS g_ibq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_nimq END AS g_nimq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_niitq END AS g_niitq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_xintq END AS g_xintq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_revtq END AS g_revtq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_cogsq END AS g_cogsq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_xsgaq END AS g_xsgaq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_tieq END AS g_tieq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_tiiq END AS g_tiiq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_txdiq END AS g_txdiq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_txdbaq END AS g_txdbaq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_txpq END AS g_txpq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_txtq END AS g_txtq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_txditcq END AS g_txditcq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_costat END AS g_costat, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_capxy END AS g_capxy, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_intanq END AS g_intanq, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_prstkcy END AS g_prstkcy, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_aqcy END AS g_aqcy, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_dvy END AS g_dvy, CASE WHEN month(date) = month(f_rdq) THEN NULL ELSE f_gvkey END AS g_gvkey
  FROM f1
)
SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, ret, retx, vol, shrout, bidlo, askhi, cfacpr, hshrcd, shrcd, siccd, exchcd, dptcq, datadate_annual, sich_annual, pstkrv_annual, pstkl_annual, capx_annual, wcapch_annual, sstk_annual, dv_annual, sicc, primexch, hprimexc, last_value(g_datadate IGNORE NULLS) OVER w AS datadate, last_value(g_fyearq IGNORE NULLS) OVER w AS fyearq, last_value(g_fqtr IGNORE NULLS) OVER w AS fqtr, last_value(g_rdq IGNORE NULLS) OVER w AS rdq, last_value(g_atq IGNORE NULLS) OVER w AS atq, last_value(g_aul3q IGNORE NULLS) OVER w AS aul3q, last_value(g_aol2q IGNORE NULLS) OVER w AS aol2q, last_value(g_capr1q IGNORE NULLS) OVER w AS capr1q, last_value(g_seqq IGNORE NULLS) OVER w AS seqq, last_value(g_ceqq IGNORE NULLS) OVER w AS ceqq, last_value(g_chq IGNORE NULLS) OVER w AS chq, last_value(g_cheq IGNORE NULLS) OVER w AS cheq, last_value(g_ltq IGNORE NULLS) OVER w AS ltq, last_value(g_deracq IGNORE NULLS) OVER w AS deracq, last_value(g_deraltq IGNORE NULLS) OVER w AS deraltq, last_value(g_derlcq IGNORE NULLS) OVER w AS derlcq, last_value(g_derlltq IGNORE NULLS) OVER w AS derlltq, last_value(g_derhedglq IGNORE NULLS) OVER w AS derhedglq, last_value(g_dlcq IGNORE NULLS) OVER w AS dlcq, last_value(g_dlttq IGNORE NULLS) OVER w AS dlttq, last_value(g_dvpq IGNORE NULLS) OVER w AS dvpq, last_value(g_prcraq IGNORE NULLS) OVER w AS prcraq, last_value(g_cshopq IGNORE NULLS) OVER w AS cshopq, last_value(g_cshoq IGNORE NULLS) OVER w AS cshoq, last_value(g_mkvaltq IGNORE NULLS) OVER w AS mkvaltq, last_value(g_epspiq IGNORE NULLS) OVER w AS epspiq, last_value(g_epspxq IGNORE NULLS) OVER w AS epspxq, last_value(g_epsf12 IGNORE NULLS) OVER w AS epsf12, last_value(g_gdwlq IGNORE NULLS) OVER w AS gdwlq, last_value(g_pstkq IGNORE NULLS) OVER w AS pstkq, last_value(g_dvpspq IGNORE NULLS) OVER w AS dvpspq, last_value(g_pstkrq IGNORE NULLS) OVER w AS pstkrq, last_value(g_oibdpq IGNORE NULLS) OVER w AS oibdpq, last_value(g_oiadpq IGNORE NULLS) OVER w AS oiadpq, last_value(g_nopiq IGNORE NULLS) OVER w AS nopiq, last_value(g_dpq IGNORE NULLS) OVER w AS dpq, last_value(g_niq IGNORE NULLS) OVER w AS niq, last_value(g_piq IGNORE NULLS) OVER w AS piq, last_value(g_ibq IGNORE NULLS) OVER w AS ibq, last_value(g_nimq IGNORE NULLS) OVER w AS nimq, last_value(g_niitq IGNORE NULLS) OVER w AS niitq, last_value(g_xintq IGNORE NULLS) OVER w AS xintq, last_value(g_revtq IGNORE NULLS) OVER w AS revtq, last_value(g_cogsq IGNORE NULLS) OVER w AS cogsq, last_value(g_xsgaq IGNORE NULLS) OVER w AS xsgaq, last_value(g_tieq IGNORE NULLS) OVER w AS tieq, last_value(g_tiiq IGNORE NULLS) OVER w AS tiiq, last_value(g_txdiq IGNORE NULLS) OVER w AS txdiq, last_value(g_txdbaq IGNORE NULLS) OVER w AS txdbaq, last_value(g_txpq IGNORE NULLS) OVER w AS txpq, last_value(g_txtq IGNORE NULLS) OVER w AS txtq, last_value(g_txditcq IGNORE NULLS) OVER w AS txditcq, last_value(g_costat IGNORE NULLS) OVER w AS costat, last_value(g_capxy IGNORE NULLS) OVER w AS capxy, last_value(g_intanq IGNORE NULLS) OVER w AS intanq, last_value(g_prstkcy IGNORE NULLS) OVER w AS prstkcy, last_value(g_aqcy IGNORE NULLS) OVER w AS aqcy, last_value(g_dvy IGNORE NULLS) OVER w AS dvy, last_value(g_gvkey IGNORE NULLS) OVER w AS gvkey
FROM m1 WINDOW w AS (PARTITION BY permno ORDER BY date ASC NULLS FIRST, gvkey ASC NULLS FIRST, rdq ASC NULLS FIRST, datadate ASC NULLS FIRST, fyearq ASC NULLS FIRST, fqtr ASC NULLS FIRST, atq ASC NULLS FIRST, aul3q ASC NULLS FIRST, aol2q ASC NULLS FIRST, capr1q ASC NULLS FIRST, seqq ASC NULLS FIRST, ceqq ASC NULLS FIRST, chq ASC NULLS FIRST, cheq ASC NULLS FIRST, ltq ASC NULLS FIRST, deracq ASC NULLS FIRST, deraltq ASC NULLS FIRST, derlcq ASC NULLS FIRST, derlltq ASC NULLS FIRST, derhedglq ASC NULLS FIRST, dlcq ASC NULLS FIRST, dlttq ASC NULLS FIRST, dvpq ASC NULLS FIRST, prcraq ASC NULLS FIRST, cshopq ASC NULLS FIRST, cshoq ASC NULLS FIRST, mkvaltq ASC NULLS FIRST, epspiq ASC NULLS FIRST, epspxq ASC NULLS FIRST, epsf12 ASC NULLS FIRST, gdwlq ASC NULLS FIRST, pstkq ASC NULLS FIRST, dvpspq ASC NULLS FIRST, pstkrq ASC NULLS FIRST, oibdpq ASC NULLS FIRST, oiadpq ASC NULLS FIRST, nopiq ASC NULLS FIRST, dpq ASC NULLS FIRST, niq ASC NULLS FIRST, piq ASC NULLS FIRST, ibq ASC NULLS FIRST, nimq ASC NULLS FIRST, niitq ASC NULLS FIRST, xintq ASC NULLS FIRST, revtq ASC NULLS FIRST, cogsq ASC NULLS FIRST, xsgaq ASC NULLS FIRST, tieq ASC NULLS FIRST, tiiq ASC NULLS FIRST, txdiq ASC NULLS FIRST, txdbaq ASC NULLS FIRST, txpq ASC NULLS FIRST, txtq ASC NULLS FIRST, txditcq ASC NULLS FIRST, costat ASC NULLS FIRST, capxy ASC NULLS FIRST, intanq ASC NULLS FIRST, prstkcy ASC NULLS FIRST, aqcy ASC NULLS FIRST, dvy ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
