-- The filings dated before the anchor of the trailing-year screen.
SELECT * FROM main.disclosures WHERE disc_date < DATE '2024-08-17'
