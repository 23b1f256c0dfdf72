WITH s AS (SELECT item_no, variant_code, location_code FROM (SELECT DISTINCT * FROM item_ledger WHERE posting_date < DATE '2024-07-01' AND ((location_code LIKE 'R%' AND location_code NOT LIKE '%L') OR location_code = 'ONLINE')) GROUP BY ALL HAVING SUM(quantity) > 0),
k AS (SELECT item_no, variant_code, color, size FROM sku_card WHERE color IS NOT NULL AND size IS NOT NULL),
h AS (SELECT DISTINCT item_no, color, location_code, size FROM s JOIN k USING (item_no, variant_code)),
r AS (SELECT DISTINCT h.item_no, h.color, h.location_code, k.size FROM h JOIN k USING (item_no, color))
SELECT item_no, color, location_code, CAST(COUNT(*) AS INT) AS sizes, CAST(COUNT(h.size) AS INT) AS in_stock, list_sort(list(r.size) FILTER (h.size IS NULL)) AS missing
FROM r LEFT JOIN h USING (item_no, color, location_code, size) GROUP BY ALL HAVING COUNT(*) > COUNT(h.size)
