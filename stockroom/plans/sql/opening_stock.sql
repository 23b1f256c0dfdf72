WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),(2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01')) t(year,month,start,next)), l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L'))
SELECT l.item_no, m.year, m.month, CAST(SUM(l.quantity) AS DECIMAL(38,2)) AS value
FROM l JOIN months m ON l.posting_date < m.start GROUP BY l.item_no, m.year, m.month
