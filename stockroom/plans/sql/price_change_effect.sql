WITH days AS (SELECT item_no, CAST(g.d AS DATE) AS day, arg_max(unit_price, (start_date, price_no)) AS price
  FROM item_price, generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)
  WHERE unit_price IS NOT NULL AND start_date <= g.d AND (end_date IS NULL OR end_date >= g.d) GROUP BY ALL),
c AS (SELECT a.item_no, b.day AS change_date, a.price AS old_price, b.price AS new_price FROM days a JOIN days b ON a.item_no = b.item_no AND b.day = a.day + 1
      WHERE a.price <> b.price AND b.day BETWEEN DATE '2023-01-29' AND DATE '2024-06-03'),
s AS (SELECT item_no, posting_date, quantity, amount FROM order_line JOIN order_header USING (document_no) WHERE document_no NOT ILIKE 'SR%')
SELECT c.*, COALESCE(SUM(quantity) FILTER (posting_date < change_date), 0) AS units_before, COALESCE(SUM(quantity) FILTER (posting_date >= change_date), 0) AS units_after,
  COALESCE(SUM(amount) FILTER (posting_date < change_date), 0) AS revenue_before, COALESCE(SUM(amount) FILTER (posting_date >= change_date), 0) AS revenue_after
FROM c LEFT JOIN s ON s.item_no = c.item_no AND posting_date BETWEEN change_date - 28 AND change_date + 27 GROUP BY ALL
