WITH g AS (SELECT h.store_no, l.item_no,
             CAST(SUM(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount ELSE l.amount END) AS DECIMAL(38,2)) AS net_amount
           FROM order_line l JOIN order_header h ON h.document_no = l.document_no GROUP BY ALL),
r AS (SELECT *,
        CAST(row_number() OVER w AS INT) AS rank,
        SUM(CASE WHEN net_amount > 0 THEN net_amount END) OVER (PARTITION BY store_no) AS total,
        SUM(CASE WHEN net_amount > 0 THEN net_amount END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through
      FROM g WINDOW w AS (PARTITION BY store_no ORDER BY net_amount DESC NULLS LAST, item_no ASC NULLS FIRST))
SELECT store_no, item_no, net_amount, rank,
       CASE WHEN net_amount > 0 THEN CAST(net_amount AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share,
       CASE WHEN net_amount > 0 THEN CAST(through AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN net_amount > 0 AND through - net_amount < total * 0.80 THEN 'A'
            WHEN net_amount > 0 AND through - net_amount < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r
