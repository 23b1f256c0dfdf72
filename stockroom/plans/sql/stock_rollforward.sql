WITH months AS (SELECT * FROM (VALUES (2024,1,DATE '2024-01-01',DATE '2024-02-01'),(2024,2,DATE '2024-02-01',DATE '2024-03-01'),
      (2024,3,DATE '2024-03-01',DATE '2024-04-01'),(2024,4,DATE '2024-04-01',DATE '2024-05-01'),
      (2024,5,DATE '2024-05-01',DATE '2024-06-01'),(2024,6,DATE '2024-06-01',DATE '2024-07-01')) t(year,month,start,next)),
l AS (SELECT DISTINCT * FROM item_ledger WHERE location_code IS NOT NULL AND (location_code LIKE 'R%' OR location_code IN ('ONLINE','WH31','WH11')) AND NOT (location_code LIKE 'R%' AND location_code LIKE '%L')),
g AS (SELECT l.item_no, m.year, m.month,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE posting_date < m.start), 0) AS DECIMAL(38,2)) AS opening,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE posting_date >= m.start AND quantity > 0), 0) AS DECIMAL(38,2)) AS inflow,
  CAST(COALESCE(SUM(quantity) FILTER (WHERE posting_date >= m.start AND quantity < 0), 0) AS DECIMAL(38,2)) AS outflow
  FROM l JOIN months m ON l.posting_date < m.next GROUP BY ALL)
SELECT *, CAST(opening + inflow + outflow AS DECIMAL(38,2)) AS closing FROM g
