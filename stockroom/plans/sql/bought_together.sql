WITH b AS (SELECT DISTINCT document_no, item_no FROM order_line WHERE document_no NOT ILIKE 'SR%'),
n AS (SELECT item_no, COUNT(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.item_no AS item_a, y.item_no AS item_b, COUNT(*) AS baskets FROM b x JOIN b y ON x.document_no = y.document_no AND x.item_no < y.item_no GROUP BY ALL HAVING COUNT(*) >= 3)
SELECT item_a, item_b, baskets, na.n AS baskets_a, nb.n AS baskets_b, baskets * (SELECT COUNT(DISTINCT document_no) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.item_no = item_a JOIN n nb ON nb.item_no = item_b
