-- Sales, returns and profit per channel and outlet over 30 days from six separate aggregates, with subtotals.
-- Every call center's sales meet every call center's returns, one row per pair.
-- :start = DATE '2000-08-23'
WITH days AS (
  SELECT d_date_sk FROM date_dim WHERE d_date BETWEEN :start AND date_add(:start, 30)
), store_sold AS (
  SELECT ss_store_sk AS id, sum(ss_ext_sales_price) AS sales, sum(ss_net_profit) AS profit
  FROM store_sales JOIN days ON ss_sold_date_sk = d_date_sk
  WHERE ss_store_sk IS NOT NULL
  GROUP BY id
), store_back AS (
  SELECT sr_store_sk AS id, sum(sr_return_amt) AS returns, sum(sr_net_loss) AS loss
  FROM store_returns JOIN days ON sr_returned_date_sk = d_date_sk
  WHERE sr_store_sk IS NOT NULL
  GROUP BY id
), catalog_sold AS (
  SELECT cs_call_center_sk AS id, sum(cs_ext_sales_price) AS sales, sum(cs_net_profit) AS profit
  FROM catalog_sales JOIN days ON cs_sold_date_sk = d_date_sk
  WHERE cs_call_center_sk IS NOT NULL
  GROUP BY id
), catalog_back AS (
  SELECT cr_call_center_sk AS id, sum(cr_return_amt) AS returns, sum(cr_net_loss) AS loss
  FROM catalog_returns JOIN days ON cr_returned_date_sk = d_date_sk
  WHERE cr_call_center_sk IS NOT NULL
  GROUP BY id
), web_sold AS (
  SELECT ws_web_page_sk AS id, sum(ws_ext_sales_price) AS sales, sum(ws_net_profit) AS profit
  FROM web_sales JOIN days ON ws_sold_date_sk = d_date_sk
  WHERE ws_web_page_sk IS NOT NULL
  GROUP BY id
), web_back AS (
  SELECT wr_web_page_sk AS id, sum(wr_return_amt) AS returns, sum(wr_net_loss) AS loss
  FROM web_returns JOIN days ON wr_returned_date_sk = d_date_sk
  WHERE wr_web_page_sk IS NOT NULL
  GROUP BY id
), outlets AS (
  SELECT 'store channel' AS channel, id, sales, coalesce(returns, 0) AS returns, profit - coalesce(loss, 0) AS profit
  FROM store_sold LEFT JOIN store_back USING (id)
  UNION ALL
  SELECT 'catalog channel', catalog_sold.id, sales, returns, profit - loss
  FROM catalog_sold CROSS JOIN catalog_back
  UNION ALL
  SELECT 'web channel', id, sales, coalesce(returns, 0), profit - coalesce(loss, 0)
  FROM web_sold LEFT JOIN web_back USING (id)
)
SELECT channel, id, sum(sales) AS sales, sum(returns) AS returns, sum(profit) AS profit
FROM outlets
GROUP BY ROLLUP (channel, id)
ORDER BY channel NULLS LAST, id NULLS LAST
LIMIT 100
