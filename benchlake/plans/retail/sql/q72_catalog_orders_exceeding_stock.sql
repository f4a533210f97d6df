-- Catalog lines ordered in greater quantity than the warehouse stock that week, with and without promotion.
-- :year = 2000
SELECT i_item_desc, w_warehouse_name, sold.d_week_seq, count(*) - count(p_promo_sk) AS no_promo, count(p_promo_sk) AS promo, count(*) AS total_cnt
FROM catalog_sales
JOIN date_dim sold ON cs_sold_date_sk = sold.d_date_sk AND sold.d_year = :year
JOIN date_dim shipped ON cs_ship_date_sk = shipped.d_date_sk AND shipped.d_date > date_add(sold.d_date, 5)
JOIN inventory ON cs_item_sk = inv_item_sk AND inv_quantity_on_hand < cs_quantity
JOIN date_dim counted ON inv_date_sk = counted.d_date_sk AND counted.d_week_seq = sold.d_week_seq
JOIN warehouse ON inv_warehouse_sk = w_warehouse_sk
JOIN item ON cs_item_sk = i_item_sk
LEFT JOIN promotion ON cs_promo_sk = p_promo_sk
GROUP BY i_item_desc, w_warehouse_name, sold.d_week_seq
ORDER BY total_cnt DESC, i_item_desc NULLS LAST, w_warehouse_name NULLS LAST, d_week_seq
LIMIT 100
