-- Web net paid over category and class with subtotals for twelve months, ranked within the parent level.
-- :month_seq = 1200
WITH totals AS (
  SELECT sum(ws_net_paid) AS total_sum, i_category, i_class, CAST(grouping(i_category) + grouping(i_class) AS INT) AS lochierarchy
  FROM web_sales JOIN date_dim ON ws_sold_date_sk = d_date_sk AND d_month_seq BETWEEN :month_seq AND :month_seq + 11 JOIN item ON ws_item_sk = i_item_sk
  GROUP BY ROLLUP (i_category, i_class)
)
SELECT *, rank() OVER (PARTITION BY lochierarchy, CASE WHEN lochierarchy = 0 THEN i_category END ORDER BY total_sum DESC) AS rank_within_parent
FROM totals
ORDER BY lochierarchy DESC, CASE WHEN lochierarchy = 0 THEN i_category END NULLS LAST, rank_within_parent, i_class NULLS LAST
LIMIT 100
