-- Item days on which cumulative web sales exceed cumulative store sales within a twelve-month window.
-- :month_seq = 1200
WITH web AS (
  SELECT ws_item_sk AS item_sk, d_date, sum(sum(ws_sales_price)) OVER (PARTITION BY ws_item_sk ORDER BY d_date) AS cume_sales
  FROM web_sales JOIN date_dim ON ws_sold_date_sk = d_date_sk
  WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
  GROUP BY ws_item_sk, d_date
), store_ AS (
  SELECT ss_item_sk AS item_sk, d_date, sum(sum(ss_sales_price)) OVER (PARTITION BY ss_item_sk ORDER BY d_date) AS cume_sales
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
  WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
  GROUP BY ss_item_sk, d_date
), days AS (
  SELECT item_sk, d_date, web.cume_sales AS web_sales, store_.cume_sales AS store_sales,
         max(web.cume_sales) OVER so_far AS web_cumulative, max(store_.cume_sales) OVER so_far AS store_cumulative
  FROM web FULL JOIN store_ USING (item_sk, d_date)
  WINDOW so_far AS (PARTITION BY item_sk ORDER BY d_date)
)
SELECT * FROM days WHERE web_cumulative > store_cumulative ORDER BY item_sk, d_date LIMIT 100
