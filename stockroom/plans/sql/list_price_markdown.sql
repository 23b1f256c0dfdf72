WITH l AS (SELECT store_no, year(posting_date) AS year, month(posting_date) AS month, quantity, amount_including_vat,
      (SELECT arg_max(p.unit_price, (p.start_date, p.price_no)) FROM item_price p WHERE p.item_no = order_line.item_no AND p.unit_price IS NOT NULL
         AND p.start_date <= order_header.posting_date AND (p.end_date IS NULL OR p.end_date >= order_header.posting_date)) AS price
    FROM order_line JOIN order_header USING (document_no) WHERE document_no NOT ILIKE 'SR%'),
s AS (SELECT store_no, year, month, COALESCE(SUM(quantity) FILTER (price IS NOT NULL), 0) AS units, COALESCE(SUM(quantity * price), 0) AS list_value,
    COALESCE(SUM(amount_including_vat) FILTER (price IS NOT NULL), 0) AS gross_amount, COUNT(*) FILTER (price IS NULL) AS unpriced_lines FROM l GROUP BY ALL)
SELECT *, CASE WHEN list_value <> 0 THEN 1 - CAST(gross_amount AS DOUBLE) / CAST(list_value AS DOUBLE) END AS markdown FROM s
