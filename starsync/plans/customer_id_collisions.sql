-- Distinct raw customer ids sharing one 5-character form in an extract.
SELECT extract_date, cid AS customer_id, raw_ids, n AS rows FROM (
  SELECT extract_date, rpad(customer_id, 5, ' ') AS cid, count(DISTINCT customer_id) AS raw_ids, count(*) AS n
  FROM customers WHERE customer_id IS NOT NULL GROUP BY 1, 2) WHERE raw_ids >= 2
