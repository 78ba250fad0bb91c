SELECT seq, if(year(disc_date) = 2024, 'current', 'prior') AS period,
       strftime(disc_date, '%Y%m%d') AS date_key, code, disc_date, sales, op, eps, bps
FROM disclosures
WHERE isodow(disc_date) <= 5
  AND (disc_date BETWEEN DATE '2024-04-16' AND DATE '2024-05-15'
       OR disc_date BETWEEN DATE '2023-04-17' AND DATE '2023-05-16')
