SELECT row_number() OVER (ORDER BY count(*) DESC, category_basket)::INT AS basket_rank,
  category_basket AS basket, count(*) AS customers
FROM picked_baskets
GROUP BY category_basket
QUALIFY basket_rank <= 10
