SELECT item_no, CASE WHEN contains(lower(nfc_normalize(description)), 'nữ') THEN 'Nữ' ELSE 'Nam' END AS gender FROM item_card
