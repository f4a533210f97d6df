-- Sales, returns and profit per channel and outlet over 30 days for promoted items above a price, with subtotals.
-- :start = DATE '2000-08-23'
-- :price = 50
WITH days AS (
  SELECT d_date_sk FROM date_dim WHERE d_date BETWEEN :start AND date_add(:start, 30)
), outlets AS (
  SELECT 'store channel' AS channel, 'store' || s_store_id AS id, ss_ext_sales_price AS sales, coalesce(sr_return_amt, 0) AS returns,
         ss_net_profit - coalesce(sr_net_loss, 0) AS profit
  FROM store_sales
  JOIN days ON ss_sold_date_sk = d_date_sk
  JOIN item ON ss_item_sk = i_item_sk AND i_current_price > :price
  JOIN promotion ON ss_promo_sk = p_promo_sk AND p_channel_tv = 'N'
  JOIN store ON ss_store_sk = s_store_sk
  LEFT JOIN store_returns ON ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk
  UNION ALL
  SELECT 'catalog channel' AS channel, 'catalog_page' || cp_catalog_page_id AS id, cs_ext_sales_price AS sales, coalesce(cr_return_amt, 0) AS returns,
         cs_net_profit - coalesce(cr_net_loss, 0) AS profit
  FROM catalog_sales
  JOIN days ON cs_sold_date_sk = d_date_sk
  JOIN item ON cs_item_sk = i_item_sk AND i_current_price > :price
  JOIN promotion ON cs_promo_sk = p_promo_sk AND p_channel_tv = 'N'
  JOIN catalog_page ON cs_catalog_page_sk = cp_catalog_page_sk
  LEFT JOIN catalog_returns ON cs_order_number = cr_order_number AND cs_item_sk = cr_item_sk
  UNION ALL
  SELECT 'web channel' AS channel, 'web_site' || web_site_id AS id, ws_ext_sales_price AS sales, coalesce(wr_return_amt, 0) AS returns,
         ws_net_profit - coalesce(wr_net_loss, 0) AS profit
  FROM web_sales
  JOIN days ON ws_sold_date_sk = d_date_sk
  JOIN item ON ws_item_sk = i_item_sk AND i_current_price > :price
  JOIN promotion ON ws_promo_sk = p_promo_sk AND p_channel_tv = 'N'
  JOIN web_site ON ws_web_site_sk = web_site_sk
  LEFT JOIN web_returns ON ws_order_number = wr_order_number AND ws_item_sk = wr_item_sk
)
SELECT channel, id, sum(sales) AS sales, sum(returns) AS returns, sum(profit) AS profit
FROM outlets
GROUP BY ROLLUP (channel, id)
ORDER BY channel NULLS LAST, id NULLS LAST
LIMIT 100
