SELECT * REPLACE (unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent),
       concat_ws(',',
                 if(order_id <> '', NULL, 'order_id'),
                 if(customer_id <> '', NULL, 'customer_id'),
                 if(category <> '', NULL, 'category'),
                 if(product_name <> '', NULL, 'product_name'),
                 if(unit_price > 0, NULL, 'unit_price'),
                 if(quantity > 0, NULL, 'quantity'),
                 if(discount_percent NOT BETWEEN 0 AND 1, 'discount_percent', NULL)) AS failed_rules
FROM raw_transactions
WHERE failed_rules <> ''
