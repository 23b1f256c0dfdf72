SELECT item_no, variant_code, location_code, CAST(SUM(quantity) AS DECIMAL(38,2)) AS quantity
FROM (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL)
GROUP BY item_no, variant_code, location_code HAVING SUM(quantity) < 0
