-- Valid orders of the last extract inside the 1990s calendar with their day key.
WITH h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1)
SELECT order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key FROM vh
WHERE extract_date = (SELECT max(extract_date) FROM order_headers) AND order_date >= TIMESTAMP '1990-01-01' AND order_date < TIMESTAMP '2000-01-01'
