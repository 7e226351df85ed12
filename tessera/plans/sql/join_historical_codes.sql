-- Price rows with the codes recorded on exactly their date.
SELECT p.*, c.shrcd, c.siccd, c.exchcd, c.primexch
FROM crsp_monthly p LEFT JOIN crsp_hist_codes c ON p.permno = c.permno AND p.date = c.date
