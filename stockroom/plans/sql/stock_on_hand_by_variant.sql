WITH l AS (SELECT DISTINCT * FROM item_ledger
           WHERE trim(item_no) IN ('10A00000000') AND trim(location_code) IN ('R001', 'ONLINE', 'WH11')
             AND trim(variant_code) IN ('00S', '00M', '01L'))
SELECT l.item_no, l.location_code, l.variant_code, s.size, s.unit_price, s.color, b.barcode, s.description,
       s.product_group_code, CAST(SUM(l.quantity) AS DECIMAL(38,2)) AS quantity
FROM l LEFT JOIN sku_card s ON s.sku = l.sku
       LEFT JOIN item_barcode b ON b.variant_code = s.variant_code AND b.item_no = l.item_no
GROUP BY ALL HAVING SUM(l.quantity) <> 0
