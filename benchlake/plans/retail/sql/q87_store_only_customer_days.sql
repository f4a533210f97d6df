-- Customer-days with store purchases but none by catalog or web on the same day, over twelve months.
-- :month_seq = 1200
SELECT count(*) AS store_only
FROM (
  SELECT c_last_name, c_first_name, d_date
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN customer ON ss_customer_sk = c_customer_sk
  WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
  EXCEPT
  SELECT c_last_name, c_first_name, d_date
  FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk JOIN customer ON cs_bill_customer_sk = c_customer_sk
  WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
  EXCEPT
  SELECT c_last_name, c_first_name, d_date
  FROM web_sales JOIN date_dim ON ws_sold_date_sk = d_date_sk JOIN customer ON ws_bill_customer_sk = c_customer_sk
  WHERE d_month_seq BETWEEN :month_seq AND :month_seq + 11
)
