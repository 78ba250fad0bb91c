SELECT DISTINCT disc_no, code, disc_date, sales, op, eps, bps FROM disclosures
