SELECT order_status, is_successful_sale,
       count(*) AS order_count,
       coalesce(sum(order_value), 0)::DOUBLE AS unguarded_revenue,
       coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue,
       if(is_successful_sale, 0, coalesce(sum(order_value), 0))::DOUBLE AS overstatement,
       0::BIGINT AS violations
FROM history
GROUP BY order_status, is_successful_sale
