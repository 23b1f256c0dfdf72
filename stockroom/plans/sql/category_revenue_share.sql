WITH g AS (SELECT CAST(year(h.posting_date) AS INT) AS year, CAST(month(h.posting_date) AS INT) AS month, l.category_code,
  CAST(SUM(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount ELSE l.amount END) AS DECIMAL(38,2)) AS net_amount FROM order_line l JOIN order_header h ON h.document_no = l.document_no GROUP BY ALL)
SELECT *, CASE WHEN SUM(net_amount) OVER (PARTITION BY year, month) <> 0
  THEN CAST(net_amount AS DOUBLE) / CAST(SUM(net_amount) OVER (PARTITION BY year, month) AS DOUBLE) END AS share FROM g
