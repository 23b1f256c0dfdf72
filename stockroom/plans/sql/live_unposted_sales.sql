WITH p AS (SELECT order_no AS k FROM posted_invoice UNION ALL SELECT return_order_no FROM posted_credit_memo),
m AS (SELECT external_document_no AS k, REGEXP_FULL_MATCH(TRIM(external_document_no), '[+-]?[0-9][0-9,]*([.][0-9]*)?') AS is_number FROM posted_credit_memo WHERE return_order_no = ''),
t AS (SELECT document_no, COUNT(*) AS lines, SUM(CASE WHEN document_no ILIKE 'SR%' THEN -amount ELSE amount END) AS net FROM order_line GROUP BY document_no)
SELECT h.document_no, store_no, posting_date, COALESCE(lines, 0) AS lines, COALESCE(net, 0) AS net_amount
FROM order_header h LEFT JOIN t USING (document_no)
WHERE NOT EXISTS (FROM p WHERE k = h.document_no)
  AND NOT EXISTS (FROM m WHERE NOT is_number AND k = h.external_document_no)
  AND NOT EXISTS (FROM m WHERE is_number AND k = h.web_order_id)
