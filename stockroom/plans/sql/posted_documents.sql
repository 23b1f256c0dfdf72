SELECT h.document_no, COALESCE(a.posted_no, b.posted_no, c.posted_no) AS posted_no
FROM (SELECT * FROM order_header) h
LEFT JOIN (SELECT posted_no, order_no AS k FROM posted_invoice UNION ALL SELECT posted_no, return_order_no FROM posted_credit_memo) a
  ON a.k = h.document_no
LEFT JOIN (SELECT * FROM posted_credit_memo WHERE return_order_no = '' AND NOT COALESCE(trim(external_document_no) <> '' AND regexp_full_match(trim(external_document_no), '^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?$'), false)) b
  ON b.external_document_no = h.external_document_no 
LEFT JOIN (SELECT * FROM posted_credit_memo WHERE return_order_no = '' AND COALESCE(trim(external_document_no) <> '' AND regexp_full_match(trim(external_document_no), '^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?$'), false)) c
  ON c.external_document_no = h.web_order_id 
