SELECT category,
       count(*) AS order_count,
       if(count(DISTINCT discount_percent) > 1, regr_slope(quantity, discount_percent), NULL)
           AS slope,
       if(slope IS NOT NULL, regr_intercept(quantity, discount_percent), NULL) AS intercept,
       if(slope IS NOT NULL AND count(DISTINCT quantity) > 1, regr_r2(quantity, discount_percent), NULL)
           AS r_squared
FROM sales
WHERE discount_percent BETWEEN 0 AND 1
GROUP BY category
