-- Orders whose customer or date changed since the previous extract.
WITH h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1),
d AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev FROM (
  SELECT extract_date FROM products UNION SELECT extract_date FROM categories UNION SELECT extract_date FROM customers
  UNION SELECT extract_date FROM order_headers UNION SELECT extract_date FROM order_details))
SELECT n.order_id, n.extract_date, o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.order_date AS old_order_date, n.order_date AS new_order_date
FROM vh n JOIN d ON d.extract_date = n.extract_date JOIN vh o ON o.order_id = n.order_id AND o.extract_date = d.prev
WHERE o.customer_id IS DISTINCT FROM n.customer_id OR o.order_date IS DISTINCT FROM n.order_date
