SELECT s.sku, s.item_no, s.unit_price AS sku_price, i.unit_price AS item_price,
       CAST(s.unit_price - i.unit_price AS DECIMAL(19,2)) AS difference
FROM sku_card s JOIN item_card i ON s.item_no = i.item_no
WHERE s.unit_price IS DISTINCT FROM i.unit_price
