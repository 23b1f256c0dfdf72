WITH l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')),
b AS (SELECT item_no, SUM(quantity) AS bal FROM l GROUP BY item_no),
m AS (SELECT DISTINCT item_no, c AS collection FROM (SELECT item_no, unnest(collections) AS c FROM item_card) WHERE c IS NOT NULL)
SELECT collection, COUNT(*) AS items, CAST(SUM(COALESCE(bal, 0)) AS DECIMAL(38,2)) AS quantity
FROM m LEFT JOIN b USING (item_no) GROUP BY collection
