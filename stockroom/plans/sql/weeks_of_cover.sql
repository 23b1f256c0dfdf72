WITH l AS (SELECT DISTINCT * FROM item_ledger
           WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11'))
             AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L') AND posting_date < DATE '2024-07-01'),
g AS (SELECT item_no, location_code, CAST(SUM(quantity) AS DECIMAL(38,2)) AS stock,
        -COALESCE(SUM(quantity) FILTER (WHERE entry_type = 1 AND document_type IN (1, 0)
                                        AND posting_date >= DATE '2024-07-01' - INTERVAL 56 DAY), 0) / 8.0 AS weekly_sales
      FROM l GROUP BY ALL)
SELECT item_no, location_code, stock, CAST(weekly_sales AS DOUBLE) AS weekly_sales,
       CASE WHEN weekly_sales > 0 THEN CAST(stock AS DOUBLE) / weekly_sales END AS weeks_of_cover
FROM g WHERE stock > 0
