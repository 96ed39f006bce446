-- The last order_details extract with quantity 100 on every line of product 17.
SELECT order_id, product_id, unit_price, CASE WHEN product_id = 17 THEN 100 ELSE quantity END AS quantity, extract_date
FROM order_details WHERE extract_date = (SELECT max(extract_date) FROM order_details)
