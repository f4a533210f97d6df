-- Products whose sales net of returns, over all channels together, fell by more than a tenth from one year to the next.
-- :year = 2001
WITH returned AS (
  SELECT 'store' AS channel, sr_ticket_number AS order_number, sr_item_sk AS item_sk, sr_return_quantity AS quantity, sr_return_amt AS amount FROM store_returns
  UNION ALL
  SELECT 'catalog', cr_order_number, cr_item_sk, cr_return_quantity, cr_return_amt FROM catalog_returns
  UNION ALL
  SELECT 'web', wr_order_number, wr_item_sk, wr_return_quantity, wr_return_amt FROM web_returns
), back AS (
  SELECT channel, order_number, item_sk, sum(quantity) AS back_quantity, sum(amount) AS back_amount
  FROM returned GROUP BY channel, order_number, item_sk
), sold AS (
  SELECT 'store' AS channel, ss_ticket_number AS order_number, ss_item_sk AS item_sk, ss_sold_date_sk AS date_sk, ss_quantity AS quantity,
         ss_ext_sales_price AS amount
  FROM store_sales
  UNION ALL
  SELECT 'catalog', cs_order_number, cs_item_sk, cs_sold_date_sk, cs_quantity, cs_ext_sales_price FROM catalog_sales
  UNION ALL
  SELECT 'web', ws_order_number, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_ext_sales_price FROM web_sales
), net AS (
  SELECT i_brand_id, i_class_id, i_category_id, i_manufact_id, d_year = :year AS current,
         coalesce(quantity, 0) - coalesce(back_quantity, 0) AS quantity, coalesce(amount, 0) - coalesce(back_amount, 0) AS amount
  FROM sold
  JOIN date_dim ON date_sk = d_date_sk AND d_year BETWEEN :year - 1 AND :year
  JOIN item ON item_sk = i_item_sk
  LEFT JOIN back USING (channel, order_number, item_sk)
), products AS (
  SELECT i_brand_id, i_class_id, i_category_id, i_manufact_id,
         sum(CASE WHEN current THEN 0 ELSE quantity END) AS prev_quantity, sum(CASE WHEN current THEN quantity ELSE 0 END) AS curr_quantity,
         CAST(sum(CASE WHEN current THEN 0 ELSE amount END) AS DECIMAL(22, 2)) AS prev_amount,
         CAST(sum(CASE WHEN current THEN amount ELSE 0 END) AS DECIMAL(22, 2)) AS curr_amount
  FROM net
  GROUP BY i_brand_id, i_class_id, i_category_id, i_manufact_id
)
SELECT * FROM products WHERE prev_quantity > 0 AND curr_quantity * 10 < prev_quantity * 9
