-- Inventory per warehouse and item 30 days before and after a date, where stock changed by at most half.
-- :date = DATE '2000-03-11'
WITH stock AS (
  SELECT w_warehouse_name, i_item_id,
         sum(CASE WHEN d_date < :date THEN inv_quantity_on_hand ELSE 0 END) AS inv_before,
         sum(CASE WHEN d_date >= :date THEN inv_quantity_on_hand ELSE 0 END) AS inv_after
  FROM inventory
  JOIN date_dim ON inv_date_sk = d_date_sk
  JOIN warehouse ON inv_warehouse_sk = w_warehouse_sk
  JOIN item ON inv_item_sk = i_item_sk
  WHERE d_date BETWEEN date_sub(:date, 30) AND date_add(:date, 30)
  GROUP BY w_warehouse_name, i_item_id
)
SELECT *
FROM stock
WHERE inv_before > 0 AND inv_after * 3 >= inv_before * 2 AND inv_after * 2 <= inv_before * 3
ORDER BY w_warehouse_name NULLS LAST, i_item_id NULLS LAST
LIMIT 100
