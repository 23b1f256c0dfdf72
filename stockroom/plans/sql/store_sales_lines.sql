SELECT h.store_no, h.document_no, h.posting_date, l.item_no, l.variant_code, l.category_code, s.color, s.size,
       l.quantity, l.amount, l.amount_including_vat, l.line_discount_amount
FROM order_line l JOIN order_header h ON h.document_no = l.document_no
JOIN store_location p ON p.company = 'RETAILCO' AND p.location_code = h.location_code
  AND h.posting_date BETWEEN p.start_date AND p.end_date
JOIN sku_card s ON s.item_no = l.item_no AND s.variant_code = l.variant_code
WHERE l.item_no IN (SELECT item_no FROM item_card)
