-- Store brand months far from their yearly average, with the previous and next month's sales.
-- :year = 2000
WITH months AS (
  SELECT i_category, i_brand_id, s_store_id, d_year, d_moy, sum(ss_sales_price) AS sum_sales
  FROM store_sales
  JOIN item ON ss_item_sk = i_item_sk
  JOIN date_dim ON ss_sold_date_sk = d_date_sk
  JOIN store ON ss_store_sk = s_store_sk
  WHERE d_year = :year OR d_year = :year - 1 AND d_moy = 12 OR d_year = :year + 1 AND d_moy = 1
  GROUP BY i_category, i_brand_id, s_store_id, d_year, d_moy
), compared AS (
  SELECT *, sum(sum_sales) OVER year AS total, count(sum_sales) OVER year AS n, lag(sum_sales) OVER run AS psum, lead(sum_sales) OVER run AS nsum
  FROM months
  WINDOW year AS (PARTITION BY i_category, i_brand_id, s_store_id, d_year),
         run AS (PARTITION BY i_category, i_brand_id, s_store_id ORDER BY d_year, d_moy)
)
SELECT i_category, i_brand_id, s_store_id, d_year, d_moy, CAST(total AS DOUBLE) / n AS avg_monthly_sales, sum_sales, psum, nsum
FROM compared
WHERE d_year = :year AND total > 0 AND abs(sum_sales * n - total) * 10 > total
ORDER BY sum_sales - CAST(total AS DOUBLE) / n, s_store_id NULLS LAST, i_category NULLS LAST, i_brand_id NULLS LAST, d_year, d_moy
LIMIT 100
