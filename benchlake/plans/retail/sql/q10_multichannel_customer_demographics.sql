-- Store customers who also bought on the web or by catalog in the same months, by demographic profile.
-- :year = 2000
WITH days AS (
  SELECT d_date_sk FROM date_dim WHERE d_year = :year AND d_moy BETWEEN 1 AND 4
)
SELECT cd_marital_status, cd_education_status, count(*) AS cnt
FROM customer
JOIN customer_demographics ON c_current_cdemo_sk = cd_demo_sk
WHERE EXISTS (SELECT 1 FROM store_sales JOIN days ON ss_sold_date_sk = d_date_sk WHERE ss_customer_sk = c_customer_sk)
  AND (EXISTS (SELECT 1 FROM web_sales JOIN days ON ws_sold_date_sk = d_date_sk WHERE ws_bill_customer_sk = c_customer_sk)
    OR EXISTS (SELECT 1 FROM catalog_sales JOIN days ON cs_sold_date_sk = d_date_sk WHERE cs_bill_customer_sk = c_customer_sk))
GROUP BY cd_marital_status, cd_education_status
ORDER BY cd_marital_status NULLS LAST, cd_education_status NULLS LAST
LIMIT 100
