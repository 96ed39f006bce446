-- Per table and extract: rows, copies, null keys, conflicting keys, valid rows.
SELECT 'categories' AS "table", r.extract_date, r.rows, r.rows - g.n AS duplicate_rows, g.nk AS null_key_rows,
       g.ck AS conflicting_key_rows, g.n - g.nk - g.ck AS valid_rows
FROM (SELECT extract_date, count(*) AS rows FROM categories GROUP BY 1) r
JOIN (SELECT extract_date, sum(n) AS n, sum(CASE WHEN nk THEN n ELSE 0 END) AS nk,
             sum(CASE WHEN NOT nk AND n > 1 THEN n ELSE 0 END) AS ck
      FROM (SELECT extract_date, category_id, (category_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM categories) GROUP BY ALL)
      GROUP BY 1) g USING (extract_date)
UNION ALL
SELECT 'products' AS "table", r.extract_date, r.rows, r.rows - g.n AS duplicate_rows, g.nk AS null_key_rows,
       g.ck AS conflicting_key_rows, g.n - g.nk - g.ck AS valid_rows
FROM (SELECT extract_date, count(*) AS rows FROM products GROUP BY 1) r
JOIN (SELECT extract_date, sum(n) AS n, sum(CASE WHEN nk THEN n ELSE 0 END) AS nk,
             sum(CASE WHEN NOT nk AND n > 1 THEN n ELSE 0 END) AS ck
      FROM (SELECT extract_date, product_id, (product_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM products) GROUP BY ALL)
      GROUP BY 1) g USING (extract_date)
UNION ALL
SELECT 'customers' AS "table", r.extract_date, r.rows, r.rows - g.n AS duplicate_rows, g.nk AS null_key_rows,
       g.ck AS conflicting_key_rows, g.n - g.nk - g.ck AS valid_rows
FROM (SELECT extract_date, count(*) AS rows FROM (SELECT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers) GROUP BY 1) r
JOIN (SELECT extract_date, sum(n) AS n, sum(CASE WHEN nk THEN n ELSE 0 END) AS nk,
             sum(CASE WHEN NOT nk AND n > 1 THEN n ELSE 0 END) AS ck
      FROM (SELECT extract_date, customer_id, (customer_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM (SELECT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers)) GROUP BY ALL)
      GROUP BY 1) g USING (extract_date)
UNION ALL
SELECT 'order_headers' AS "table", r.extract_date, r.rows, r.rows - g.n AS duplicate_rows, g.nk AS null_key_rows,
       g.ck AS conflicting_key_rows, g.n - g.nk - g.ck AS valid_rows
FROM (SELECT extract_date, count(*) AS rows FROM order_headers GROUP BY 1) r
JOIN (SELECT extract_date, sum(n) AS n, sum(CASE WHEN nk THEN n ELSE 0 END) AS nk,
             sum(CASE WHEN NOT nk AND n > 1 THEN n ELSE 0 END) AS ck
      FROM (SELECT extract_date, order_id, (order_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM order_headers) GROUP BY ALL)
      GROUP BY 1) g USING (extract_date)
UNION ALL
SELECT 'order_details' AS "table", r.extract_date, r.rows, r.rows - g.n AS duplicate_rows, g.nk AS null_key_rows,
       g.ck AS conflicting_key_rows, g.n - g.nk - g.ck AS valid_rows
FROM (SELECT extract_date, count(*) AS rows FROM order_details GROUP BY 1) r
JOIN (SELECT extract_date, sum(n) AS n, sum(CASE WHEN nk THEN n ELSE 0 END) AS nk,
             sum(CASE WHEN NOT nk AND n > 1 THEN n ELSE 0 END) AS ck
      FROM (SELECT extract_date, order_id, product_id, (order_id IS NULL OR product_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM order_details) GROUP BY ALL)
      GROUP BY 1) g USING (extract_date)
