SELECT h.store_no, h.posting_date,
  CAST(SUM(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount ELSE l.amount END) AS DECIMAL(38,2)) AS net_amount,
  CAST(SUM(CASE WHEN upper(h.document_no) LIKE 'SR%' THEN -l.amount_including_vat ELSE l.amount_including_vat END) AS DECIMAL(38,2)) AS gross_amount,
  COUNT(*) AS line_count
FROM (SELECT DISTINCT ON (document_no, line_no) * FROM order_line) l JOIN order_header h ON h.document_no = l.document_no
GROUP BY ALL
