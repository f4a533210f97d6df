-- Average, count and distinct count of store list prices in six quantity bands, side by side.
SELECT *
FROM (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b1_lp, count(ss_list_price) AS b1_cnt, count(DISTINCT ss_list_price) AS b1_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 0 AND 5
    AND (ss_list_price BETWEEN 900 AND 910 OR ss_coupon_amt BETWEEN 0 AND 1000 OR ss_wholesale_cost BETWEEN 800 AND 820)
) CROSS JOIN (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b2_lp, count(ss_list_price) AS b2_cnt, count(DISTINCT ss_list_price) AS b2_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 6 AND 10
    AND (ss_list_price BETWEEN 915 AND 925 OR ss_coupon_amt BETWEEN 1000 AND 2000 OR ss_wholesale_cost BETWEEN 860 AND 880)
) CROSS JOIN (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b3_lp, count(ss_list_price) AS b3_cnt, count(DISTINCT ss_list_price) AS b3_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 11 AND 15
    AND (ss_list_price BETWEEN 930 AND 940 OR ss_coupon_amt BETWEEN 2000 AND 3000 OR ss_wholesale_cost BETWEEN 920 AND 940)
) CROSS JOIN (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b4_lp, count(ss_list_price) AS b4_cnt, count(DISTINCT ss_list_price) AS b4_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 16 AND 20
    AND (ss_list_price BETWEEN 945 AND 955 OR ss_coupon_amt BETWEEN 3000 AND 4000 OR ss_wholesale_cost BETWEEN 980 AND 1000)
) CROSS JOIN (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b5_lp, count(ss_list_price) AS b5_cnt, count(DISTINCT ss_list_price) AS b5_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 21 AND 25
    AND (ss_list_price BETWEEN 960 AND 970 OR ss_coupon_amt BETWEEN 4000 AND 5000 OR ss_wholesale_cost BETWEEN 1040 AND 1060)
) CROSS JOIN (
  SELECT CAST(avg(ss_list_price) AS DOUBLE) AS b6_lp, count(ss_list_price) AS b6_cnt, count(DISTINCT ss_list_price) AS b6_cntd
  FROM store_sales
  WHERE ss_quantity BETWEEN 26 AND 30
    AND (ss_list_price BETWEEN 975 AND 985 OR ss_coupon_amt BETWEEN 5000 AND 6000 OR ss_wholesale_cost BETWEEN 1100 AND 1120)
)
