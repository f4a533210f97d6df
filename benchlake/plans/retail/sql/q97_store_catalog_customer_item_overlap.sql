-- Customer-item pairs bought only in stores, only by catalog, or in both, over twelve months.
-- :month_seq = 1200
WITH days AS (
  SELECT d_date_sk FROM date_dim WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
), store_pairs AS (
  SELECT DISTINCT ss_customer_sk AS customer_sk, ss_item_sk AS item_sk, 1 AS s FROM store_sales JOIN days ON ss_sold_date_sk = d_date_sk
), catalog_pairs AS (
  SELECT DISTINCT cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, 1 AS c FROM catalog_sales JOIN days ON cs_sold_date_sk = d_date_sk
)
SELECT count_if(c IS NULL) AS store_only, count_if(s IS NULL) AS catalog_only, count_if(s = c) AS store_and_catalog
FROM store_pairs FULL JOIN catalog_pairs USING (customer_sk, item_sk)
