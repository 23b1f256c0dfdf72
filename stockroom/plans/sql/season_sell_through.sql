WITH l AS (SELECT DISTINCT entry_no, item_no, location_code, posting_date, entry_type, document_type, quantity FROM item_ledger
           WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11'))
             AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')
             AND ((entry_type = 0 AND document_type = 5) OR (entry_type = 4 AND document_type = 9 AND quantity > 0)
                  OR (entry_type = 1 AND document_type IN (1, 0)))),
s AS (SELECT item_no, max(season) AS season FROM item_card GROUP BY item_no),
g AS (SELECT l.location_code, s.season, CAST(year(l.posting_date) AS INT) AS year, CAST(month(l.posting_date) AS INT) AS month,
        CAST(COALESCE(SUM(l.quantity) FILTER (WHERE entry_type <> 1), 0) AS DECIMAL(38,2)) AS received,
        CAST(-COALESCE(SUM(l.quantity) FILTER (WHERE entry_type = 1), 0) AS DECIMAL(38,2)) AS sold
      FROM l LEFT JOIN s ON s.item_no = l.item_no GROUP BY ALL),
c AS (SELECT *, CAST(SUM(received) OVER w AS DECIMAL(38,2)) AS received_to_date,
        CAST(SUM(sold) OVER w AS DECIMAL(38,2)) AS sold_to_date FROM g
      WINDOW w AS (PARTITION BY location_code, season ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT location_code, season, year, month, received, sold, received_to_date, sold_to_date,
       CASE WHEN received_to_date > 0 THEN CAST(sold_to_date AS DOUBLE) / CAST(received_to_date AS DOUBLE) END AS sell_through
FROM c
