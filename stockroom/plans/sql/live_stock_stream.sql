SELECT item_no, variant_code, location_code, CAST(SUM(quantity) AS DECIMAL(38,2)) AS quantity
FROM (SELECT DISTINCT * FROM item_ledger) GROUP BY ALL HAVING SUM(quantity) <> 0
