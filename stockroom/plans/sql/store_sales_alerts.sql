WITH t AS (SELECT document_no, SUM(amount) AS amount FROM order_line GROUP BY document_no),
d AS (
  SELECT store_no, posting_date AS day, COUNT(*) AS docs, SUM(CASE WHEN document_no ILIKE 'SR%' THEN -amount ELSE amount END) AS rev
  FROM order_header LEFT JOIN t USING (document_no) WHERE store_no IS NOT NULL AND posting_date IS NOT NULL GROUP BY ALL
),
k AS (SELECT store_no, CAST(UNNEST(generate_series(MIN(day), (SELECT MAX(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY store_no),
c AS (SELECT store_no, day, COALESCE(docs, 0) AS docs, CAST(COALESCE(rev, 0) AS DECIMAL(30, 4)) AS rev FROM k LEFT JOIN d USING (store_no, day)),
p AS (SELECT x.store_no, x.day, x.docs, x.rev, y.docs AS past_docs, y.rev AS past FROM c x JOIN c y ON x.store_no = y.store_no AND x.day - y.day IN (7, 14, 21, 28, 35, 42, 49, 56)),
e AS (SELECT *, MEDIAN(past) OVER w AS expected, COUNT(*) OVER w AS n, MIN(past_docs) OVER w AS least FROM p WINDOW w AS (PARTITION BY store_no, day)),
s AS (SELECT store_no, day, docs, rev, expected, MIN(least) AS least, MEDIAN(ABS(past - expected)) AS spread FROM e WHERE n = 8 GROUP BY ALL),
a AS (SELECT *, CASE WHEN docs = 0 AND least > 0 THEN 'missing' WHEN rev - expected > 5 * spread THEN 'high' WHEN expected - rev > 5 * spread THEN 'low' END AS kind FROM s)
SELECT store_no, day, kind, rev AS revenue, expected, spread FROM a WHERE kind IS NOT NULL
