-- Store gross margin over category and class with subtotals, each row ranked within its parent level.
-- :year = 2000
WITH totals AS (
  SELECT try_divide(CAST(sum(ss_net_profit) AS DOUBLE), CAST(sum(ss_ext_sales_price) AS DOUBLE)) AS gross_margin, i_category, i_class, CAST(grouping(i_category) + grouping(i_class) AS INT) AS lochierarchy
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk AND d_year = :year JOIN item ON ss_item_sk = i_item_sk
  GROUP BY ROLLUP (i_category, i_class)
)
SELECT *, rank() OVER (PARTITION BY lochierarchy, CASE WHEN lochierarchy = 0 THEN i_category END ORDER BY gross_margin ASC NULLS LAST) AS rank_within_parent
FROM totals
ORDER BY lochierarchy DESC, CASE WHEN lochierarchy = 0 THEN i_category END NULLS LAST, rank_within_parent, i_class NULLS LAST
LIMIT 100
