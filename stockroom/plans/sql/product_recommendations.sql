WITH b AS (
  SELECT DISTINCT customer_id AS c, product_id AS p FROM web_order_line
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM web_return WHERE order_id IS NOT NULL)
),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
r AS (SELECT x.p AS p, y.p AS q, COUNT(*) AS m FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p GROUP BY ALL HAVING COUNT(*) >= 3),
w AS (SELECT r.p, q, 1000000 * m * m // (a.n * z.n) AS closeness FROM r JOIN n a ON a.p = r.p JOIN n z ON z.p = q),
s AS (SELECT c, q, CAST(SUM(closeness) AS BIGINT) AS score FROM b JOIN w USING (p) GROUP BY ALL HAVING SUM(closeness) > 0),
f AS (SELECT * FROM s ANTI JOIN b ON b.c = s.c AND b.p = s.q)
SELECT c AS customer_id, ROW_NUMBER() OVER (PARTITION BY c ORDER BY score DESC, q) AS rank, q AS product_id, score
FROM f QUALIFY ROW_NUMBER() OVER (PARTITION BY c ORDER BY score DESC, q) <= 10
