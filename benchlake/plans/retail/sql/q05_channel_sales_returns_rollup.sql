-- Sales, returns and profit per channel and outlet over 14 days, with channel subtotals and a grand total.
-- :start = DATE '2000-08-23'
WITH days AS (
  SELECT d_date_sk FROM date_dim WHERE d_date BETWEEN :start AND date_add(:start, 14)
), outlets AS (
  SELECT 'store channel' AS channel, 'store' || s_store_id AS id, ss_ext_sales_price AS sales, 0 AS returns, ss_net_profit AS profit
  FROM store_sales JOIN days ON ss_sold_date_sk = d_date_sk JOIN store ON ss_store_sk = s_store_sk
  UNION ALL
  SELECT 'store channel', 'store' || s_store_id, 0, sr_return_amt, -sr_net_loss
  FROM store_returns JOIN days ON sr_returned_date_sk = d_date_sk JOIN store ON sr_store_sk = s_store_sk
  UNION ALL
  SELECT 'catalog channel', 'catalog_page' || cp_catalog_page_id, cs_ext_sales_price, 0, cs_net_profit
  FROM catalog_sales JOIN days ON cs_sold_date_sk = d_date_sk JOIN catalog_page ON cs_catalog_page_sk = cp_catalog_page_sk
  UNION ALL
  SELECT 'catalog channel', 'catalog_page' || cp_catalog_page_id, 0, cr_return_amt, -cr_net_loss
  FROM catalog_returns JOIN days ON cr_returned_date_sk = d_date_sk JOIN catalog_page ON cr_catalog_page_sk = cp_catalog_page_sk
  UNION ALL
  SELECT 'web channel', 'web_site' || web_site_id, ws_ext_sales_price, 0, ws_net_profit
  FROM web_sales JOIN days ON ws_sold_date_sk = d_date_sk JOIN web_site ON ws_web_site_sk = web_site_sk
  UNION ALL
  SELECT 'web channel', 'web_site' || web_site_id, 0, wr_return_amt, -wr_net_loss
  FROM web_returns JOIN days ON wr_returned_date_sk = d_date_sk
  JOIN web_sales ON wr_order_number = ws_order_number AND wr_item_sk = ws_item_sk
  JOIN web_site ON ws_web_site_sk = web_site_sk
)
SELECT channel, id, sum(sales) AS sales, sum(returns) AS returns, sum(profit) AS profit
FROM outlets
GROUP BY ROLLUP (channel, id)
ORDER BY channel NULLS LAST, id NULLS LAST
LIMIT 100
