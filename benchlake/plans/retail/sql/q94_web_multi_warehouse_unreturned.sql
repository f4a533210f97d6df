-- Count, shipping cost and profit of web orders shipped from several warehouses and never returned, over 60 days.
-- :start = DATE '2000-02-01'
WITH several AS (
  SELECT ws_order_number AS order_number FROM web_sales GROUP BY order_number HAVING count(DISTINCT ws_warehouse_sk) > 1
)
SELECT count(DISTINCT ws_order_number) AS order_count, sum(ws_ext_ship_cost) AS total_shipping_cost, sum(ws_net_profit) AS total_net_profit
FROM web_sales
JOIN date_dim ON ws_ship_date_sk = d_date_sk
WHERE d_date BETWEEN :start AND date_add(:start, 60)
  AND EXISTS (SELECT 1 FROM several WHERE order_number = ws_order_number)
  AND NOT EXISTS (SELECT 1 FROM web_returns WHERE wr_order_number = ws_order_number)
