-- Sum of catalog discounts that exceed 1.3 times the item's average discount over a 90-day window.
-- :start = DATE '2000-01-01'
WITH discounts AS (
  SELECT cs_item_sk AS item_sk, cs_ext_discount_amt AS discount
  FROM catalog_sales JOIN date_dim ON cs_sold_date_sk = d_date_sk
  WHERE d_date BETWEEN :start AND date_add(:start, 90)
), usual AS (
  SELECT item_sk, sum(discount) AS total, count(discount) AS n FROM discounts GROUP BY item_sk
)
SELECT sum(discount) AS excess_discount_amount
FROM discounts JOIN usual USING (item_sk)
WHERE discount * n * 10 > total * 13
