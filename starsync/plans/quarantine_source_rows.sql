-- Per table, extract and key: the groups of rows set aside, with reason and counts.
SELECT 'categories' AS "table", g.extract_date, CASE WHEN g.nk THEN NULL ELSE CAST(g.category_id AS VARCHAR) END AS row_key,
       CASE WHEN g.nk THEN 'null_key' ELSE 'conflicting_key' END AS reason, g.n AS distinct_rows, r.n AS raw_rows
FROM (SELECT extract_date, category_id, (category_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM categories) GROUP BY ALL) g
JOIN (SELECT extract_date, category_id, count(*) AS n FROM categories GROUP BY ALL) r ON r.extract_date = g.extract_date AND g.category_id IS NOT DISTINCT FROM r.category_id
WHERE g.nk OR g.n > 1
UNION ALL
SELECT 'products' AS "table", g.extract_date, CASE WHEN g.nk THEN NULL ELSE CAST(g.product_id AS VARCHAR) END AS row_key,
       CASE WHEN g.nk THEN 'null_key' ELSE 'conflicting_key' END AS reason, g.n AS distinct_rows, r.n AS raw_rows
FROM (SELECT extract_date, product_id, (product_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM products) GROUP BY ALL) g
JOIN (SELECT extract_date, product_id, count(*) AS n FROM products GROUP BY ALL) r ON r.extract_date = g.extract_date AND g.product_id IS NOT DISTINCT FROM r.product_id
WHERE g.nk OR g.n > 1
UNION ALL
SELECT 'customers' AS "table", g.extract_date, CASE WHEN g.nk THEN NULL ELSE CAST(g.customer_id AS VARCHAR) END AS row_key,
       CASE WHEN g.nk THEN 'null_key' ELSE 'conflicting_key' END AS reason, g.n AS distinct_rows, r.n AS raw_rows
FROM (SELECT extract_date, customer_id, (customer_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM (SELECT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers)) GROUP BY ALL) g
JOIN (SELECT extract_date, customer_id, count(*) AS n FROM (SELECT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers) GROUP BY ALL) r ON r.extract_date = g.extract_date AND g.customer_id IS NOT DISTINCT FROM r.customer_id
WHERE g.nk OR g.n > 1
UNION ALL
SELECT 'order_headers' AS "table", g.extract_date, CASE WHEN g.nk THEN NULL ELSE CAST(g.order_id AS VARCHAR) END AS row_key,
       CASE WHEN g.nk THEN 'null_key' ELSE 'conflicting_key' END AS reason, g.n AS distinct_rows, r.n AS raw_rows
FROM (SELECT extract_date, order_id, (order_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM order_headers) GROUP BY ALL) g
JOIN (SELECT extract_date, order_id, count(*) AS n FROM order_headers GROUP BY ALL) r ON r.extract_date = g.extract_date AND g.order_id IS NOT DISTINCT FROM r.order_id
WHERE g.nk OR g.n > 1
UNION ALL
SELECT 'order_details' AS "table", g.extract_date, CASE WHEN g.nk THEN NULL ELSE CAST(g.order_id AS VARCHAR) || '|' || CAST(g.product_id AS VARCHAR) END AS row_key,
       CASE WHEN g.nk THEN 'null_key' ELSE 'conflicting_key' END AS reason, g.n AS distinct_rows, r.n AS raw_rows
FROM (SELECT extract_date, order_id, product_id, (order_id IS NULL OR product_id IS NULL) AS nk, count(*) AS n FROM (SELECT DISTINCT * FROM order_details) GROUP BY ALL) g
JOIN (SELECT extract_date, order_id, product_id, count(*) AS n FROM order_details GROUP BY ALL) r ON r.extract_date = g.extract_date AND g.order_id IS NOT DISTINCT FROM r.order_id AND g.product_id IS NOT DISTINCT FROM r.product_id
WHERE g.nk OR g.n > 1
