-- Store profit over state and county with subtotals for twelve months, ranked within the parent level.
-- States qualify by a rank among themselves alone, so every state with sales does.
-- :month_seq = 1200
WITH totals AS (
  SELECT sum(ss_net_profit) AS total_sum, s_state, s_county, CAST(grouping(s_state) + grouping(s_county) AS INT) AS lochierarchy
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk AND d_month_seq BETWEEN :month_seq AND :month_seq + 11 JOIN store ON ss_store_sk = s_store_sk
  GROUP BY ROLLUP (s_state, s_county)
)
SELECT *, rank() OVER (PARTITION BY lochierarchy, CASE WHEN lochierarchy = 0 THEN s_state END ORDER BY total_sum DESC) AS rank_within_parent
FROM totals
ORDER BY lochierarchy DESC, CASE WHEN lochierarchy = 0 THEN s_state END NULLS LAST, rank_within_parent, s_county NULLS LAST
LIMIT 100
