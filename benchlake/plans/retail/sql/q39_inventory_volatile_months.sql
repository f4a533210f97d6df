-- Warehouse items whose stock varies strongly in two consecutive months.
-- :year = 2000
-- :month = 1
WITH months AS (
  SELECT inv_warehouse_sk AS w_warehouse_sk, inv_item_sk AS i_item_sk, d_moy, avg(inv_quantity_on_hand) AS mean,
         try_divide(stddev_samp(inv_quantity_on_hand), avg(inv_quantity_on_hand)) AS cov
  FROM inventory JOIN date_dim ON inv_date_sk = d_date_sk
  WHERE d_year = :year
  GROUP BY w_warehouse_sk, i_item_sk, d_moy
)
SELECT a.*, b.d_moy AS d_moy_2, b.mean AS mean_2, b.cov AS cov_2
FROM months a JOIN months b ON a.w_warehouse_sk = b.w_warehouse_sk AND a.i_item_sk = b.i_item_sk
WHERE a.d_moy = :month AND b.d_moy = :month + 1 AND a.cov > 1 AND b.cov > 1
