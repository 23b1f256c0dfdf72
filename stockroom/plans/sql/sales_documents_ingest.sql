SELECT l.document_no, l.line_no, l.item_no, l.variant_code, l.category_code, l.quantity, l.amount,
       l.amount_including_vat, l.line_discount_amount, h.store_no, h.location_code, h.posting_date
FROM (SELECT DISTINCT ON (document_no, line_no) * FROM order_line) l JOIN order_header h ON h.document_no = l.document_no
