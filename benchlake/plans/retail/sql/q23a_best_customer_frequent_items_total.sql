-- Total catalog and web sales in one month of frequently sold store items to the best store customers.
-- :first_year = 1997
-- :year = 2000
-- :month = 2
-- :threshold = 1
WITH frequent AS (
  SELECT DISTINCT ss_item_sk AS item_sk
  FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
  WHERE d_year BETWEEN :first_year AND :year
  GROUP BY substring(i_item_desc, 1, 30), ss_item_sk, d_date
  HAVING count(*) > :threshold
), spent AS (
  SELECT ss_customer_sk, sum(ss_quantity * ss_sales_price) AS total,
         sum(CASE WHEN d_year BETWEEN :first_year AND :year THEN ss_quantity * ss_sales_price END) AS recent
  FROM store_sales LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk
  WHERE ss_customer_sk IS NOT NULL
  GROUP BY ss_customer_sk
), best AS (
  SELECT ss_customer_sk AS customer_sk FROM spent WHERE total > 0.95 * (SELECT max(recent) FROM spent)
), bought AS (
  SELECT 'catalog' AS channel, cs_bill_customer_sk AS customer_sk, cs_item_sk AS item_sk, cs_sold_date_sk AS date_sk, cs_quantity * cs_list_price AS amount
  FROM catalog_sales
  UNION ALL
  SELECT 'web', ws_bill_customer_sk, ws_item_sk, ws_sold_date_sk, ws_quantity * ws_list_price
  FROM web_sales
), chosen AS (
  SELECT channel, customer_sk, amount
  FROM bought JOIN date_dim ON date_sk = d_date_sk
  WHERE d_year = :year AND d_moy = :month AND item_sk IN (SELECT item_sk FROM frequent) AND customer_sk IN (SELECT customer_sk FROM best)
)
SELECT sum(amount) AS total_sales FROM chosen
