-- Web revenue per item in chosen categories over 30 days, with its share of the class's revenue.
-- :categories = array('ECONOMY', 'PROMO', 'SMALL')
-- :start = DATE '2000-02-01'
WITH revenue AS (
  SELECT i_item_id, i_item_desc, i_category, i_class, i_current_price, sum(ws_ext_sales_price) AS itemrevenue
  FROM web_sales
  JOIN item ON ws_item_sk = i_item_sk
  JOIN date_dim ON ws_sold_date_sk = d_date_sk
  WHERE array_contains(:categories, i_category) AND d_date BETWEEN :start AND date_add(:start, 30)
  GROUP BY i_item_id, i_item_desc, i_category, i_class, i_current_price
)
SELECT *, try_divide(CAST(itemrevenue AS DOUBLE) * 100, sum(CAST(itemrevenue AS DOUBLE)) OVER (PARTITION BY i_class)) AS revenueratio
FROM revenue
ORDER BY i_category NULLS LAST, i_class NULLS LAST, i_item_id NULLS LAST, i_item_desc NULLS LAST, revenueratio NULLS LAST
LIMIT 100
