WITH l AS (SELECT DISTINCT * FROM item_ledger WHERE posting_date < DATE '2024-07-01'),
w AS (SELECT item_no, variant_code, SUM(quantity) AS supply FROM l WHERE location_code IN ('WH31','WH11') GROUP BY ALL),
s AS (SELECT item_no, variant_code, location_code, SUM(quantity) AS stock,
        -COALESCE(SUM(quantity) FILTER (posting_date >= DATE '2024-05-06' AND entry_type = 1 AND document_type IN (0, 1)), 0) AS sold
      FROM l WHERE ((location_code LIKE 'R%' AND location_code NOT LIKE '%L') OR location_code = 'ONLINE') GROUP BY ALL),
n AS (SELECT *, sold - GREATEST(stock, 0) AS need FROM s WHERE sold - GREATEST(stock, 0) > 0),
r AS (SELECT n.*, GREATEST(COALESCE(supply, 0), 0) AS supply, SUM(need) OVER (PARTITION BY item_no, variant_code ORDER BY need DESC, location_code) - need AS earlier
      FROM n LEFT JOIN w USING (item_no, variant_code))
SELECT item_no, variant_code, location_code, sold, stock, need, CAST(GREATEST(LEAST(need, supply - earlier), 0) AS DECIMAL(38,2)) AS transfer FROM r
