SELECT basket, count(*) AS order_count, (sum(count(*)) OVER ())::BIGINT AS total_orders
FROM published_baskets
GROUP BY basket
QUALIFY order_count * 200 >= total_orders
