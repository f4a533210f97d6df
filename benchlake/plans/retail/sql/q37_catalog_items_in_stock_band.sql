-- Items in a price band with moderate stock during 60 days that also sold by catalog.
-- :price = 20
-- :start = DATE '2000-02-01'
SELECT DISTINCT i_item_id, i_item_desc, i_current_price
FROM item
WHERE i_current_price BETWEEN :price AND :price + 30
  AND EXISTS (SELECT 1 FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk
              WHERE inv_item_sk = i_item_sk AND inv_quantity_on_hand BETWEEN 100 AND 500 AND d_date BETWEEN :start AND date_add(:start, 60))
  AND EXISTS (SELECT 1 FROM catalog_sales WHERE cs_item_sk = i_item_sk)
ORDER BY i_item_id NULLS LAST, i_item_desc NULLS LAST
LIMIT 100
