SELECT posting_date, location_code, entry_type, CAST(SUM(quantity) AS DECIMAL(38,2)) AS quantity, COUNT(*) AS entries
FROM (SELECT DISTINCT * FROM item_ledger) GROUP BY ALL
