-- Items in the top ten by quantity or currency return ratio in one month, for each sales channel.
-- :year = 2000
-- :month = 12
-- :return_amt = 10000
WITH ratios AS (
  SELECT 'web' AS channel, ws_item_sk AS item, try_divide(CAST(sum(wr_return_quantity) AS DOUBLE), CAST(sum(ws_quantity) AS DOUBLE)) AS return_ratio,
         try_divide(CAST(sum(wr_return_amt) AS DOUBLE), CAST(sum(ws_net_paid) AS DOUBLE)) AS currency_ratio
  FROM web_sales
  JOIN web_returns ON ws_order_number = wr_order_number AND ws_item_sk = wr_item_sk
  JOIN date_dim ON ws_sold_date_sk = d_date_sk
  WHERE d_year = :year AND d_moy = :month AND ws_net_profit > 1 AND ws_net_paid > 0 AND ws_quantity > 0 AND wr_return_amt > :return_amt
  GROUP BY item
  UNION ALL
  SELECT 'catalog' AS channel, cs_item_sk AS item, try_divide(CAST(sum(cr_return_quantity) AS DOUBLE), CAST(sum(cs_quantity) AS DOUBLE)) AS return_ratio,
         try_divide(CAST(sum(cr_return_amt) AS DOUBLE), CAST(sum(cs_net_paid) AS DOUBLE)) AS currency_ratio
  FROM catalog_sales
  JOIN catalog_returns ON cs_order_number = cr_order_number AND cs_item_sk = cr_item_sk
  JOIN date_dim ON cs_sold_date_sk = d_date_sk
  WHERE d_year = :year AND d_moy = :month AND cs_net_profit > 1 AND cs_net_paid > 0 AND cs_quantity > 0 AND cr_return_amt > :return_amt
  GROUP BY item
  UNION ALL
  SELECT 'store' AS channel, ss_item_sk AS item, try_divide(CAST(sum(sr_return_quantity) AS DOUBLE), CAST(sum(ss_quantity) AS DOUBLE)) AS return_ratio,
         try_divide(CAST(sum(sr_return_amt) AS DOUBLE), CAST(sum(ss_net_paid) AS DOUBLE)) AS currency_ratio
  FROM store_sales
  JOIN store_returns ON ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk
  JOIN date_dim ON ss_sold_date_sk = d_date_sk
  WHERE d_year = :year AND d_moy = :month AND ss_net_profit > 1 AND ss_net_paid > 0 AND ss_quantity > 0 AND sr_return_amt > :return_amt
  GROUP BY item
), ranked AS (
  SELECT channel, item, return_ratio, rank() OVER (PARTITION BY channel ORDER BY return_ratio) AS return_rank,
         rank() OVER (PARTITION BY channel ORDER BY currency_ratio) AS currency_rank
  FROM ratios
)
SELECT DISTINCT *
FROM ranked
WHERE return_rank <= 10 OR currency_rank <= 10
ORDER BY channel, return_rank, currency_rank, item
LIMIT 100
