WITH l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L'))
SELECT item_no, CAST(SUM(quantity) FILTER (WHERE posting_date < DATE '2024-07-01') AS DECIMAL(38,2)) AS balance,
       MAX(posting_date) FILTER (WHERE entry_type = 1 AND document_type IN (1, 0)) AS last_sale_date
FROM l GROUP BY item_no
HAVING SUM(quantity) FILTER (WHERE posting_date < DATE '2024-07-01') > 0
   AND COUNT(*) FILTER (WHERE entry_type = 1 AND document_type IN (1, 0) AND posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') = 0
