-- Catalog sales net of refunds per warehouse state and item, 30 days before and after a date.
-- :date = DATE '2000-03-11'
SELECT w_state, i_item_id,
       sum(CASE WHEN d_date < :date THEN cs_sales_price - coalesce(cr_refunded_cash, 0) ELSE 0 END) AS sales_before,
       sum(CASE WHEN d_date >= :date THEN cs_sales_price - coalesce(cr_refunded_cash, 0) ELSE 0 END) AS sales_after
FROM catalog_sales
LEFT JOIN catalog_returns ON cs_order_number = cr_order_number AND cs_item_sk = cr_item_sk
JOIN warehouse ON cs_warehouse_sk = w_warehouse_sk
JOIN item ON cs_item_sk = i_item_sk
JOIN date_dim ON cs_sold_date_sk = d_date_sk
WHERE d_date BETWEEN date_sub(:date, 30) AND date_add(:date, 30)
GROUP BY w_state, i_item_id
ORDER BY w_state NULLS LAST, i_item_id NULLS LAST
LIMIT 100
