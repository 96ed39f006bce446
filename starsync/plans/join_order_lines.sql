-- Valid lines of the last extract with their valid order's customer and date.
WITH h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1),
d_d AS (SELECT DISTINCT * FROM order_details),
d_n AS (SELECT extract_date, order_id, product_id, count(*) AS n FROM d_d
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
vd AS (SELECT d_d.* FROM d_d JOIN d_n USING (extract_date, order_id, product_id) WHERE d_n.n = 1)
SELECT vd.order_id, vd.product_id, vh.customer_id, vh.order_date, vd.unit_price, vd.quantity
FROM vd JOIN vh ON vd.extract_date = vh.extract_date AND vd.order_id = vh.order_id WHERE vd.extract_date = (SELECT max(extract_date) FROM order_details)
