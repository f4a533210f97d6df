-- Above-average sales of brand, class and category combinations sold in all three channels, by channel with rollup.
-- :year = 1998
WITH sales AS (
  SELECT 'store' AS channel, ss_item_sk AS item_sk, ss_sold_date_sk AS date_sk, ss_quantity AS quantity, ss_list_price AS list_price FROM store_sales
  UNION ALL
  SELECT 'catalog' AS channel, cs_item_sk AS item_sk, cs_sold_date_sk AS date_sk, cs_quantity AS quantity, cs_list_price AS list_price FROM catalog_sales
  UNION ALL
  SELECT 'web' AS channel, ws_item_sk AS item_sk, ws_sold_date_sk AS date_sk, ws_quantity AS quantity, ws_list_price AS list_price FROM web_sales
), lines AS (
  SELECT channel, i_brand_id, i_class_id, i_category_id, d_date, d_year, d_moy, d_week_seq, quantity * list_price AS amount
  FROM sales JOIN date_dim ON date_sk = d_date_sk JOIN item ON item_sk = i_item_sk
), shared AS (
  SELECT i_brand_id, i_class_id, i_category_id
  FROM lines
  WHERE d_year BETWEEN :year AND :year + 2
  GROUP BY i_brand_id, i_class_id, i_category_id
  HAVING count(DISTINCT channel) = 3
), average AS (
  SELECT sum(amount) AS total, count(amount) AS n FROM lines WHERE d_year BETWEEN :year AND :year + 2
), groups AS (
  SELECT channel, i_brand_id, i_class_id, i_category_id, sum(amount) AS sales, count(*) AS number_sales
  FROM lines JOIN shared USING (i_brand_id, i_class_id, i_category_id)
  WHERE d_year = :year + 2 AND d_moy = 11
  GROUP BY channel, i_brand_id, i_class_id, i_category_id
)
SELECT channel, i_brand_id, i_class_id, i_category_id, sum(sales) AS sum_sales, sum(number_sales) AS sum_number_sales
FROM groups CROSS JOIN average
WHERE sales * n > total
GROUP BY ROLLUP (channel, i_brand_id, i_class_id, i_category_id)
ORDER BY channel NULLS LAST, i_brand_id NULLS LAST, i_class_id NULLS LAST, i_category_id NULLS LAST
LIMIT 100
