SELECT document_no, line_no, quantity,
  CAST(CASE WHEN upper(document_no) LIKE 'SR%' THEN -amount ELSE amount END AS DECIMAL(18,2)) AS net_amount,
  CAST(CASE WHEN upper(document_no) LIKE 'SR%' THEN -amount_including_vat ELSE amount_including_vat END AS DECIMAL(18,2)) AS gross_amount,
  CAST(CASE WHEN upper(document_no) LIKE 'SR%' THEN -line_discount_amount ELSE line_discount_amount END AS DECIMAL(18,2)) AS discount_amount
FROM order_line
