"""Reference SQL for the staging extract and the star report (tests run it on DuckDB)."""

SNAPSHOT_EXTRACT_SQL = """
SELECT customer_number, customer_name, customer_street_address, customer_zip_code,
       customer_city, customer_state
FROM customer_extract
WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extract
                      WHERE extracted_at <= TIMESTAMP '2024-06-28 12:00:00')"""

# First load at the first customer copy: version 1 of every unambiguous member and product,
# all orders entered by then (latest re-extraction per order), looked up by natural key and
# order day; the report groups loaded orders by year, quarter and product category.
SALES_BY_QUARTER_SQL = """
WITH t0 AS (SELECT min(extracted_at) AS t FROM customer_extract),
c_all AS (
  SELECT DISTINCT customer_number, customer_name, customer_street_address,
         customer_zip_code, customer_city, customer_state
  FROM customer_extract WHERE extracted_at = (SELECT t FROM t0)
),
c AS (
  SELECT customer_number FROM c_all GROUP BY 1 HAVING count(*) = 1
),
p_at AS (
  SELECT max(extracted_at) AS t FROM product_extract WHERE extracted_at <= (SELECT t FROM t0)
),
p_all AS (
  SELECT DISTINCT product_code, product_name, product_category
  FROM product_extract WHERE extracted_at = (SELECT t FROM p_at)
),
p AS (
  SELECT * FROM p_all
  WHERE product_code IN (SELECT product_code FROM p_all GROUP BY 1 HAVING count(*) = 1)
),
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number
                                 ORDER BY entry_date DESC NULLS LAST,
                                          order_amount DESC NULLS LAST,
                                          order_date DESC NULLS LAST,
                                          customer_number DESC NULLS LAST,
                                          product_code DESC NULLS LAST) AS rn
    FROM sales_order
    WHERE entry_date IS NULL OR entry_date <= (SELECT t FROM t0)
  ) WHERE rn = 1
),
f AS (
  SELECT CAST(o.order_date AS DATE) AS d, p.product_category, o.order_amount
  FROM o
  JOIN c ON c.customer_number = o.customer_number
  JOIN p ON p.product_code = o.product_code
  WHERE CAST(o.order_date AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2035-12-31'
)
SELECT CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS TINYINT) AS quarter,
       product_category, count(*) AS orders, sum(order_amount) AS amount
FROM f GROUP BY 1, 2, 3"""

# The first load's inputs (the CTEs of the report above), then every order it rejects.
FACT_REJECTS_SQL = SALES_BY_QUARTER_SQL.split(",\nf AS (")[0] + """
SELECT o.order_number, o.customer_number, o.product_code, o.order_date, o.order_amount,
  CASE WHEN o.order_date IS NULL THEN 'missing_date'
       WHEN CAST(o.order_date AS DATE) NOT BETWEEN DATE '2015-01-01' AND DATE '2035-12-31'
         THEN 'date_outside_calendar'
       WHEN o.customer_number IS NULL THEN 'missing_customer'
       WHEN c.customer_number IS NULL THEN 'unknown_customer'
       WHEN o.product_code IS NULL THEN 'missing_product'
       WHEN p.product_code IS NULL THEN 'unknown_product'
  END AS reject_reason
FROM o
LEFT JOIN c ON c.customer_number = o.customer_number
LEFT JOIN p ON p.product_code = o.product_code
WHERE c.customer_number IS NULL OR p.product_code IS NULL OR o.order_date IS NULL
   OR CAST(o.order_date AS DATE) NOT BETWEEN DATE '2015-01-01' AND DATE '2035-12-31'"""

ORDER_CALENDAR_SQL = """
WITH b AS (SELECT min(CAST(entry_date AS DATE)) AS lo, max(CAST(entry_date AS DATE)) AS hi
           FROM sales_order),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM b)
SELECT CAST(date_diff('day', (SELECT lo FROM b), calendar_date) + 1 AS INTEGER) AS date_sk, calendar_date,
       CAST(month(calendar_date) AS TINYINT) AS month, strftime(calendar_date, '%B') AS month_name,
       CAST(quarter(calendar_date) AS TINYINT) AS quarter, CAST(year(calendar_date) AS SMALLINT) AS year
FROM d"""

ORDERS_ENTERED_BETWEEN_SQL = """
SELECT order_number, customer_number, product_code, order_date, entry_date, order_amount
FROM sales_order
WHERE entry_date > TIMESTAMP '2024-06-24 00:00:00' AND entry_date < TIMESTAMP '2024-06-26 00:00:00'"""

ORDER_RESEQUENCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY entry_date ASC NULLS FIRST, order_number,
       order_date ASC NULLS FIRST, order_amount ASC NULLS FIRST,
       customer_number ASC NULLS FIRST, product_code ASC NULLS FIRST) AS BIGINT) AS order_number,
       order_number AS source_order_number, customer_number, product_code, order_date,
       entry_date, order_amount
FROM sales_order"""

ORDER_KEY_AUDIT_SQL = """
SELECT 'null_key' AS "check", CAST(NULL AS VARCHAR) AS key, count(*) AS n_rows
FROM sales_order WHERE order_number IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_key', '{"order_number":' || order_number || '}', count(*)
FROM sales_order WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'orphan:customer_number', '{"customer_number":' || customer_number || '}', count(*)
FROM sales_order
WHERE customer_number IS NOT NULL
  AND customer_number NOT IN (SELECT customer_number FROM customer_extract
                              WHERE customer_number IS NOT NULL)
GROUP BY customer_number
UNION ALL
SELECT 'orphan:product_code', '{"product_code":' || product_code || '}', count(*)
FROM sales_order
WHERE product_code IS NOT NULL
  AND product_code NOT IN (SELECT product_code FROM product_extract
                           WHERE product_code IS NOT NULL)
GROUP BY product_code"""

ORDER_EXTRACT_MARKS_SQL = """
WITH t AS (
  SELECT extracted_at AS run_time, row_number() OVER (ORDER BY extracted_at) - 1 AS k
  FROM (SELECT DISTINCT extracted_at FROM customer_extract)
),
placed AS (
  SELECT o.order_number, o.entry_date,
         CASE WHEN o.entry_date IS NULL THEN 0
              ELSE (SELECT min(k) FROM t WHERE t.run_time >= o.entry_date) END AS k
  FROM sales_order o
),
top AS (SELECT k, max(order_number) AS m FROM placed WHERE entry_date IS NOT NULL GROUP BY k),
marks AS (
  SELECT t.k, t.run_time,
         coalesce((SELECT max(m) FROM top WHERE top.k < t.k), 0) AS mark_before,
         coalesce((SELECT max(m) FROM top WHERE top.k <= t.k), 0) AS mark_after
  FROM t WHERE t.k > 0
)
SELECT marks.run_time, marks.mark_before, marks.mark_after,
       count(p.order_number) FILTER (WHERE p.order_number > marks.mark_before) AS appended,
       count(p.order_number) FILTER (WHERE p.order_number <= marks.mark_before) AS late
FROM marks LEFT JOIN placed p ON p.k = marks.k
GROUP BY marks.run_time, marks.mark_before, marks.mark_after"""
