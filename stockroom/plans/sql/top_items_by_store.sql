WITH g AS (SELECT h.store_no, l.item_no, CAST(SUM(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount ELSE l.amount END) AS DECIMAL(38,2)) AS net_amount FROM order_line l JOIN order_header h ON h.document_no = l.document_no GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_no ORDER BY net_amount DESC, item_no ASC) AS INT) AS rank FROM g)
SELECT store_no, rank, item_no, net_amount FROM r WHERE rank <= 5
