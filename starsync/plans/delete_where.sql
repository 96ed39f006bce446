-- The last order_details extract without the lines of product 17.
SELECT * FROM order_details WHERE extract_date = (SELECT max(extract_date) FROM order_details) AND (product_id <> 17 OR product_id IS NULL)
