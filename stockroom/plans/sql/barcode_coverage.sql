WITH v AS (SELECT item_no, variant_code FROM sku_card UNION SELECT item_no, variant_code FROM item_barcode)
SELECT v.item_no, v.variant_code,
  (SELECT ANY_VALUE(s.sku) FROM sku_card s WHERE s.item_no = v.item_no AND s.variant_code = v.variant_code) AS sku,
  (SELECT COUNT(*) FROM item_barcode b WHERE b.item_no = v.item_no AND b.variant_code = v.variant_code) AS barcodes
FROM v
