WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),
      (2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01'),
      (2024,5,DATE '2024-05-01',DATE '2024-06-01'),(2024,6,DATE '2024-06-01',DATE '2024-07-01')) t(year,month,start,next)),
l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')),
r AS (SELECT l.item_no, m.year, m.month,
  COALESCE(SUM(quantity) FILTER (WHERE posting_date < m.start), 0) AS opening,
  COALESCE(SUM(quantity), 0) AS closing,
  -COALESCE(SUM(quantity) FILTER (WHERE posting_date >= m.start AND entry_type = 1 AND document_type IN (1, 0)), 0) AS sold
  FROM l JOIN months m ON l.posting_date < m.next GROUP BY ALL),
c AS (SELECT item_no, max(category_code) AS category_code FROM item_card GROUP BY item_no),
g AS (SELECT c.category_code, r.year, r.month, COUNT(*) AS items,
        CAST(SUM(sold) AS DECIMAL(38,2)) AS units_sold, CAST(SUM(opening) AS DECIMAL(38,2)) AS opening_stock,
        CAST(SUM(closing) AS DECIMAL(38,2)) AS closing_stock
      FROM r LEFT JOIN c ON c.item_no = r.item_no GROUP BY ALL)
SELECT *, CASE WHEN opening_stock + closing_stock > 0
               THEN CAST(units_sold AS DOUBLE) / (CAST(opening_stock + closing_stock AS DOUBLE) / 2) END AS turnover
FROM g
