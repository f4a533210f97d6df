-- Count, shipping cost and profit of catalog orders shipped from several warehouses and never returned, over 60 days.
-- :start = DATE '2000-02-01'
WITH several AS (
  SELECT cs_order_number AS order_number FROM catalog_sales GROUP BY order_number HAVING count(DISTINCT cs_warehouse_sk) > 1
)
SELECT count(DISTINCT cs_order_number) AS order_count, sum(cs_ext_ship_cost) AS total_shipping_cost, sum(cs_net_profit) AS total_net_profit
FROM catalog_sales
JOIN date_dim ON cs_ship_date_sk = d_date_sk
WHERE d_date BETWEEN :start AND date_add(:start, 60)
  AND EXISTS (SELECT 1 FROM several WHERE order_number = cs_order_number)
  AND NOT EXISTS (SELECT 1 FROM catalog_returns WHERE cr_order_number = cs_order_number)
