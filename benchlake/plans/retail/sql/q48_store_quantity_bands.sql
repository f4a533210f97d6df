-- Store quantity of sales in any of several demographic-and-price bands and any of several address-and-profit bands.
-- A null text leaves its band open to all.
-- :year = 2000
-- :education = array('MACHINERY', 'BUILDING', 'HOUSEHOLD')
-- :country = array('AFRICA', 'AMERICA', 'ASIA')
SELECT sum(ss_quantity) AS total_quantity
FROM store_sales
JOIN date_dim ON ss_sold_date_sk = d_date_sk
JOIN customer ON ss_customer_sk = c_customer_sk
JOIN customer_demographics ON c_current_cdemo_sk = cd_demo_sk
JOIN customer_address ON c_current_addr_sk = ca_address_sk
WHERE d_year = :year
  AND (ss_sales_price BETWEEN 0 AND 500 AND coalesce(cd_education_status = :education[0], :education[0] IS NULL)
    OR ss_sales_price BETWEEN 500 AND 1000 AND coalesce(cd_education_status = :education[1], :education[1] IS NULL)
    OR ss_sales_price BETWEEN 1000 AND 2000 AND coalesce(cd_education_status = :education[2], :education[2] IS NULL))
  AND (ss_net_profit BETWEEN 0 AND 2000 AND coalesce(ca_country = :country[0], :country[0] IS NULL)
    OR ss_net_profit BETWEEN 150 AND 3000 AND coalesce(ca_country = :country[1], :country[1] IS NULL)
    OR ss_net_profit BETWEEN 50 AND 25000 AND coalesce(ca_country = :country[2], :country[2] IS NULL))
