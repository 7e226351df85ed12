-- Cleaned panel over 1990 to 2009: exchange and status recoded, accepted links only, and the
-- quarterly columns filled forward per security, blanked in their report's
-- announcement month, then filled forward again, all in one row order.
WITH m AS (
  WITH p AS (
    SELECT * FROM crsp_monthly
    WHERE date BETWEEN DATE '1990-01-01' AND DATE '2009-12-31'
      AND ret IS NOT NULL AND NOT isnan(ret) AND prc IS NOT NULL AND NOT isnan(prc)
  )
  SELECT p.*,
         h.begdat,
         h.enddat,
         h.hshrcd,
         h.hprimexc,
         c.shrcd,
         c.siccd,
         c.exchcd,
         c.primexch,
         l.gvkey,
         l.linkdt,
         l.linkenddt,
         l.linktype,
         q.datadate,
         q.fyearq,
         q.fqtr,
         q.rdq,
         q.atq,
         q.aul3q,
         q.aol2q,
         q.costat,
         q.capr1q,
         q.seqq,
         q.ceqq,
         q.chq,
         q.cheq,
         q.ltq,
         q.deracq,
         q.deraltq,
         q.derlcq,
         q.derlltq,
         q.derhedglq,
         q.dlcq,
         q.dlttq,
         q.dvpq,
         q.prcraq,
         q.cshopq,
         q.cshoq,
         q.mkvaltq,
         q.epspiq,
         q.epspxq,
         q.epsf12,
         q.gdwlq,
         q.pstkq,
         q.dvpspq,
         q.pstkrq,
         q.oibdpq,
         q.oiadpq,
         q.nopiq,
         q.dpq,
         q.niq,
         q.piq,
         q.ibq,
         q.nimq,
         q.niitq,
         q.xintq,
         q.revtq,
         q.cogsq,
         q.xsgaq,
         q.tieq,
         q.tiiq,
         q.txdiq,
         q.txtq,
         q.txpq,
         q.txdbaq,
         q.txditcq,
         q.capxy,
         q.intanq,
         q.prstkcy,
         q.aqcy,
         q.dvy,
         b.dptcq,
         a.datadate AS datadate_annual,
         a.sich AS sich_annual,
         a.pstkrv AS pstkrv_annual,
         a.pstkl AS pstkl_annual,
         a.capx AS capx_annual,
         a.wcapch AS wcapch_annual,
         a.sstk AS sstk_annual,
         a.dv AS dv_annual,
         a.indfmt AS indfmt_annual,
         s.sic AS sicc
  FROM p
  JOIN crsp_headings h
    ON p.permno = h.permno AND p.date >= h.begdat AND p.date <= h.enddat
  LEFT JOIN crsp_hist_codes c
    ON p.permno = c.permno AND p.date = c.date
  LEFT JOIN ccm_linking_table l
    ON p.permno = l.lpermno AND coalesce(p.date >= l.linkdt, TRUE) AND coalesce(p.date <= l.linkenddt, TRUE)
  LEFT JOIN comp_quarter q
    ON l.gvkey = q.gvkey AND year(p.date) = year(q.rdq) AND month(p.date) = month(q.rdq)
  LEFT JOIN comp_bank_quarter b
    ON q.gvkey = b.gvkey AND year(p.date) = year(b.rdq) AND month(p.date) = month(b.rdq)
  LEFT JOIN comp_annual a
    ON q.gvkey = a.gvkey AND year(p.date) = year(a.datadate)
  LEFT JOIN comp_current_sic s
    ON q.gvkey = s.gvkey
), r AS (
  SELECT permno, date, permco, cusip, hexcd, hsiccd, prc, ret, retx, vol, shrout, bidlo, askhi, cfacpr, hshrcd, shrcd, siccd, exchcd, dptcq, datadate_annual, sich_annual, pstkrv_annual, pstkl_annual, capx_annual, wcapch_annual, sstk_annual, dv_annual, sicc, CASE primexch WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS primexch, CASE hprimexc WHEN 'N' THEN 1 WHEN 'A' THEN 2 WHEN 'Q' THEN 3 ELSE 4 END AS hprimexc, datadate, fyearq, fqtr, rdq, atq, aul3q, aol2q, capr1q, seqq, ceqq, chq, cheq, ltq, deracq, deraltq, derlcq, derlltq, derhedglq, dlcq, dlttq, dvpq, prcraq, cshopq, cshoq, mkvaltq, epspiq, epspxq, epsf12, gdwlq, pstkq, dvpspq, pstkrq, oibdpq, oiadpq, nopiq, dpq, niq, piq, ibq, nimq, niitq, xintq, revtq, cogsq, xsgaq, tieq, tiiq, txdiq, txdbaq, txpq, txtq, txditcq, CASE costat WHEN 'A' THEN 1 WHEN 'I' THEN 0 END AS costat, capxy, intanq, prstkcy, aqcy, dvy, gvkey
  FROM m WHERE linktype IN ('LU', 'LC', 'LS')
{lagged_rows}