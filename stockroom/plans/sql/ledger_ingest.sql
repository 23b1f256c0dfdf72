SELECT *, CAST(year(posting_date) AS INT) AS year, CAST(month(posting_date) AS INT) AS month
FROM (SELECT DISTINCT * FROM item_ledger)
WHERE location_code IS NOT NULL AND sku IS NOT NULL AND quantity <> 0
