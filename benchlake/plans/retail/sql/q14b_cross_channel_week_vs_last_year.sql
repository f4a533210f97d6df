-- Store sales of cross-channel brand, class and category combinations in one week against the same week a year earlier.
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
), this_year AS (
  SELECT channel, i_brand_id, i_class_id, i_category_id, sum(amount) AS sales, count(*) AS number_sales
  FROM lines JOIN shared USING (i_brand_id, i_class_id, i_category_id)
  WHERE channel = 'store' AND d_week_seq = (SELECT max(d_week_seq) FROM date_dim WHERE d_year = :year + 1 AND d_moy = 12 AND d_dom = 11)
  GROUP BY channel, i_brand_id, i_class_id, i_category_id
), last_year AS (
  SELECT channel, i_brand_id, i_class_id, i_category_id, sum(amount) AS sales, count(*) AS number_sales
  FROM lines JOIN shared USING (i_brand_id, i_class_id, i_category_id)
  WHERE channel = 'store' AND d_week_seq = (SELECT max(d_week_seq) FROM date_dim WHERE d_year = :year AND d_moy = 12 AND d_dom = 11)
  GROUP BY channel, i_brand_id, i_class_id, i_category_id
)
SELECT ty.channel AS ty_channel, ty.i_brand_id AS ty_brand, ty.i_class_id AS ty_class, ty.i_category_id AS ty_category,
       ty.sales AS ty_sales, ty.number_sales AS ty_number_sales,
       ly.channel AS ly_channel, ly.i_brand_id AS ly_brand, ly.i_class_id AS ly_class, ly.i_category_id AS ly_category,
       ly.sales AS ly_sales, ly.number_sales AS ly_number_sales
FROM this_year ty
JOIN last_year ly ON ty.i_brand_id = ly.i_brand_id AND ty.i_class_id = ly.i_class_id AND ty.i_category_id = ly.i_category_id
CROSS JOIN average
WHERE ty.sales * n > total AND ly.sales * n > total
ORDER BY ty_brand, ty_class, ty_category
LIMIT 100
