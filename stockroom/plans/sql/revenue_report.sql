WITH hs AS (SELECT * FROM order_header WHERE store_no IN ('S001','S007','S012','S021','S033','S038','S900','S950')),
pd AS (SELECT h.document_no, COALESCE(a.posted_no, b.posted_no, c.posted_no) AS posted_no
FROM (SELECT * FROM hs) h
LEFT JOIN (SELECT posted_no, order_no AS k FROM posted_invoice UNION ALL SELECT posted_no, return_order_no FROM posted_credit_memo) a
  ON a.k = h.document_no
LEFT JOIN (SELECT * FROM posted_credit_memo WHERE return_order_no = '' AND NOT COALESCE(trim(external_document_no) <> '' AND regexp_full_match(trim(external_document_no), '^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?$'), false)) b
  ON b.external_document_no = h.external_document_no 
LEFT JOIN (SELECT * FROM posted_credit_memo WHERE return_order_no = '' AND COALESCE(trim(external_document_no) <> '' AND regexp_full_match(trim(external_document_no), '^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?$'), false)) c
  ON c.external_document_no = h.web_order_id )
SELECT pd.posted_no, h.store_no, h.document_no, l.category_code, l.item_no, l.variant_code,
  s.item_no AS variant_item_no, s.variant_code AS variant, s.color, s.size, l.quantity,
  CAST(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount ELSE l.amount END AS DECIMAL(18,2)) AS net_amount,
  CAST(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount_including_vat ELSE l.amount_including_vat END AS DECIMAL(18,2)) AS gross_amount,
  CAST(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.line_discount_amount ELSE l.line_discount_amount END AS DECIMAL(18,2)) AS discount_amount
FROM order_line l JOIN hs h ON h.document_no = l.document_no
JOIN store_location p ON p.company = 'RETAILCO' AND p.store_no IN ('S001','S007','S012','S021','S033','S038','S900','S950')
  AND p.location_code = h.location_code AND h.posting_date BETWEEN p.start_date AND p.end_date
JOIN sku_card s ON s.item_no = l.item_no AND s.variant_code = l.variant_code
LEFT JOIN pd ON pd.document_no = h.document_no
WHERE l.item_no IN (SELECT item_no FROM item_card)
