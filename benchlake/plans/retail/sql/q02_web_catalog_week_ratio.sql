-- Web plus catalog sales by week and weekday in one year, as ratios to the same weekday 53 weeks later.
-- :year = 1998
WITH sales AS (
  SELECT ws_sold_date_sk AS date_sk, ws_ext_sales_price AS price FROM web_sales
  UNION ALL
  SELECT cs_sold_date_sk, cs_ext_sales_price FROM catalog_sales
), weeks AS (
  SELECT d_week_seq,
         sum(CASE WHEN d_day_name = 'Sunday' THEN price END) AS sun,
         sum(CASE WHEN d_day_name = 'Monday' THEN price END) AS mon,
         sum(CASE WHEN d_day_name = 'Tuesday' THEN price END) AS tue,
         sum(CASE WHEN d_day_name = 'Wednesday' THEN price END) AS wed,
         sum(CASE WHEN d_day_name = 'Thursday' THEN price END) AS thu,
         sum(CASE WHEN d_day_name = 'Friday' THEN price END) AS fri,
         sum(CASE WHEN d_day_name = 'Saturday' THEN price END) AS sat
  FROM sales JOIN date_dim ON date_sk = d_date_sk
  GROUP BY d_week_seq
), y AS (
  SELECT weeks.* FROM weeks JOIN date_dim USING (d_week_seq) WHERE d_year = :year
), z AS (
  SELECT weeks.* FROM weeks JOIN date_dim USING (d_week_seq) WHERE d_year = :year + 1
)
SELECT y.d_week_seq AS d_week_seq1,
       CAST(round(try_divide(y.sun, z.sun), 2) AS DOUBLE) AS sun_ratio,
       CAST(round(try_divide(y.mon, z.mon), 2) AS DOUBLE) AS mon_ratio,
       CAST(round(try_divide(y.tue, z.tue), 2) AS DOUBLE) AS tue_ratio,
       CAST(round(try_divide(y.wed, z.wed), 2) AS DOUBLE) AS wed_ratio,
       CAST(round(try_divide(y.thu, z.thu), 2) AS DOUBLE) AS thu_ratio,
       CAST(round(try_divide(y.fri, z.fri), 2) AS DOUBLE) AS fri_ratio,
       CAST(round(try_divide(y.sat, z.sat), 2) AS DOUBLE) AS sat_ratio
FROM y JOIN z ON z.d_week_seq = y.d_week_seq + 53
