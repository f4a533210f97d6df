-- Customers whose web returns in a year exceed 1.2 times the average of returners in the same state.
-- :year = 2000
WITH returned AS (
  SELECT wr_returning_customer_sk AS customer_sk, ca_state AS state, sum(wr_return_amt) AS total
  FROM web_returns
  JOIN date_dim ON wr_returned_date_sk = d_date_sk
  JOIN customer_address ON wr_returning_addr_sk = ca_address_sk
  WHERE d_year = :year AND wr_returning_customer_sk IS NOT NULL
  GROUP BY customer_sk, state
), states AS (
  SELECT state, sum(total) AS all_total, count(total) AS n FROM returned GROUP BY state
)
SELECT c_customer_id, c_first_name, c_last_name, state AS ctr_state, total AS ctr_total_return
FROM returned JOIN states USING (state) JOIN customer ON customer_sk = c_customer_sk
WHERE total * n * 10 > all_total * 12
ORDER BY c_customer_id NULLS LAST, c_first_name NULLS LAST, c_last_name NULLS LAST, ctr_state NULLS LAST, ctr_total_return NULLS LAST
LIMIT 100
