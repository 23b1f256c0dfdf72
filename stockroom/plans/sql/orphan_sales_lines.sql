SELECT document_no, line_no, item_no, variant_code,
  CASE WHEN document_no NOT IN (SELECT document_no FROM order_header WHERE document_no IS NOT NULL) THEN 'no_header'
       WHEN item_no NOT IN (SELECT item_no FROM item_card WHERE item_no IS NOT NULL) THEN 'unknown_item'
       WHEN NOT EXISTS (SELECT 1 FROM sku_card s WHERE s.item_no = l.item_no AND s.variant_code = l.variant_code) THEN 'unknown_variant'
  END AS reason
FROM order_line l WHERE reason IS NOT NULL
