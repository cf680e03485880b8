"""Reference SQL for the customer and product dimension jobs (tests run it on DuckDB).

Each constant is one query over tables registered under their own names
(``customer_extract``, ``product_extract``). They restate the rules in plain SQL, one
statement per result, so they can be checked against the Spark jobs.
"""

_CUSTOMER_COLS = (
    "customer_number, customer_name, customer_street_address, customer_zip_code, "
    "customer_city, customer_state"
)

# Clean copy of one customer extract: exact copies once, members with differing rows dropped.
_CLEAN_COPY = """
{name}_all AS (
  SELECT {cols} FROM customer_extract WHERE extracted_at = ({at})
),
{name}_d AS (SELECT DISTINCT * FROM {name}_all),
{name} AS (
  SELECT * FROM {name}_d
  WHERE customer_number IN (SELECT customer_number FROM {name}_d GROUP BY 1 HAVING count(*) = 1)
)"""

_FIRST_AT = "SELECT min(extracted_at) FROM customer_extract"
_RUN1_AT = (
    "SELECT min(extracted_at) FROM customer_extract "
    "WHERE CAST(extracted_at AS DATE) = DATE '2024-06-25'"
)
_RUN2_AT = (
    "SELECT min(extracted_at) FROM customer_extract "
    "WHERE CAST(extracted_at AS DATE) = DATE '2024-06-26'"
)

# The first load: dim0.
_DIM0 = (
    _CLEAN_COPY.format(name="c0", cols=_CUSTOMER_COLS, at=_FIRST_AT)
    + """,
dim0 AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_number) AS BIGINT) AS customer_sk,
         """ + _CUSTOMER_COLS + """,
         1 AS version, DATE '2022-01-01' AS effective_date, DATE '2200-01-01' AS expiry_date
  FROM c0
)"""
)

# The first daily run (R = 2024-06-25, P = 2024-06-24) against dim0.
_RUN1 = (
    _DIM0
    + ","
    + _CLEAN_COPY.format(name="s1", cols=_CUSTOMER_COLS, at=_RUN1_AT)
    + """,
present1 AS (SELECT DISTINCT customer_number FROM s1_all),
expired1 AS (
  SELECT d.customer_sk, d.customer_number,
         CASE WHEN p.customer_number IS NULL THEN 'deleted' ELSE 'moved' END AS reason,
         DATE '2024-06-24' AS expiry_date
  FROM dim0 d
  LEFT JOIN present1 p ON d.customer_number = p.customer_number
  LEFT JOIN s1 s ON d.customer_number = s.customer_number
  WHERE d.expiry_date = DATE '2200-01-01'
    AND (p.customer_number IS NULL OR d.customer_street_address <> s.customer_street_address)
),
max1 AS (SELECT coalesce(max(customer_sk), 0) AS m FROM dim0),
succ1 AS (
  SELECT CAST((SELECT m FROM max1) + row_number() OVER (ORDER BY s.customer_number) AS BIGINT)
           AS customer_sk,
         s.customer_number, s.customer_name, s.customer_street_address, s.customer_zip_code,
         s.customer_city, s.customer_state,
         v.version + 1 AS version, DATE '2024-06-24' AS effective_date,
         DATE '2200-01-01' AS expiry_date
  FROM s1 s
  JOIN expired1 e ON e.customer_number = s.customer_number AND e.reason = 'moved'
  JOIN (SELECT customer_number, max(version) AS version FROM dim0 GROUP BY 1) v
    ON v.customer_number = s.customer_number
),
ins1 AS (
  SELECT CAST((SELECT m FROM max1) + (SELECT count(*) FROM succ1)
              + row_number() OVER (ORDER BY s.customer_number) AS BIGINT) AS customer_sk,
         s.customer_number, s.customer_name, s.customer_street_address, s.customer_zip_code,
         s.customer_city, s.customer_state,
         coalesce(v.version, 0) + 1 AS version, DATE '2024-06-24' AS effective_date,
         DATE '2200-01-01' AS expiry_date
  FROM s1 s
  LEFT JOIN (SELECT customer_number, max(version) AS version FROM dim0 GROUP BY 1) v
    ON v.customer_number = s.customer_number
  WHERE s.customer_number NOT IN (
    SELECT customer_number FROM dim0 WHERE expiry_date = DATE '2200-01-01'
  )
),
rows1 AS (
  SELECT d.customer_sk, d.customer_number, d.customer_name, d.customer_street_address,
         d.customer_zip_code, d.customer_city, d.customer_state, d.version, d.effective_date,
         CASE WHEN e.customer_sk IS NOT NULL THEN e.expiry_date ELSE d.expiry_date END
           AS expiry_date
  FROM dim0 d LEFT JOIN expired1 e ON d.customer_sk = e.customer_sk
  UNION ALL SELECT * FROM succ1
  UNION ALL SELECT * FROM ins1
),
dim1 AS (
  SELECT r.customer_sk, r.customer_number,
         CASE WHEN s.customer_name <> r.customer_name THEN s.customer_name
              ELSE r.customer_name END AS customer_name,
         r.customer_street_address, r.customer_zip_code, r.customer_city, r.customer_state,
         r.version, r.effective_date, r.expiry_date
  FROM rows1 r LEFT JOIN s1 s ON r.customer_number = s.customer_number
)"""
)

INITIAL_CUSTOMER_DIM_SQL = "WITH " + _DIM0 + "\nSELECT * FROM dim0"

SCD2_EXPIRE_SQL = "WITH " + _RUN1 + "\nSELECT * FROM expired1"

MEMBERS_EXPIRED_IN_PLACE_SQL = "WITH " + _RUN1 + """
SELECT dim0.* REPLACE (coalesce(expired1.expiry_date, dim0.expiry_date) AS expiry_date)
FROM dim0 LEFT JOIN expired1 USING (customer_sk)"""

SCD2_NEW_VERSIONS_SQL = "WITH " + _RUN1 + "\nSELECT * FROM succ1"

INSERT_NEW_MEMBERS_SQL = "WITH " + _RUN1 + "\nSELECT * FROM ins1"

PERIODIC_LOAD_DIMENSION_SQL = "WITH " + _RUN1 + "\nSELECT * FROM dim1"

_RUN2_NAMES = (
    _RUN1
    + ","
    + _CLEAN_COPY.format(name="s2", cols=_CUSTOMER_COLS, at=_RUN2_AT)
)

SCD1_CHANGES_SQL = "WITH " + _RUN2_NAMES + """
SELECT d.customer_sk, d.customer_number, s.customer_name, d.customer_street_address,
       d.customer_zip_code, d.customer_city, d.customer_state, d.version, d.effective_date,
       d.expiry_date
FROM dim1 d JOIN s2 s ON d.customer_number = s.customer_number
WHERE d.customer_name <> s.customer_name"""

SCD1_APPLY_SQL = "WITH " + _RUN2_NAMES + """
SELECT d.customer_sk, d.customer_number,
       CASE WHEN d.customer_name <> s.customer_name THEN s.customer_name
            ELSE d.customer_name END AS customer_name,
       d.customer_street_address, d.customer_zip_code, d.customer_city, d.customer_state,
       d.version, d.effective_date, d.expiry_date
FROM dim1 d LEFT JOIN s2 s ON d.customer_number = s.customer_number"""

INITIAL_PRODUCT_DIM_SQL = """
WITH p_all AS (
  SELECT product_code, product_name, product_category FROM product_extract
  WHERE extracted_at = (SELECT min(extracted_at) FROM product_extract)
),
p_d AS (SELECT DISTINCT * FROM p_all),
p AS (
  SELECT * FROM p_d
  WHERE product_code IN (SELECT product_code FROM p_d GROUP BY 1 HAVING count(*) = 1)
)
SELECT CAST(row_number() OVER (ORDER BY product_code) AS BIGINT) AS product_sk,
       product_code, product_name, product_category,
       1 AS version, DATE '2022-01-01' AS effective_date, DATE '2200-01-01' AS expiry_date
FROM p"""

SNAPSHOT_KEY_VIOLATIONS_SQL = """
SELECT extracted_at, customer_number, count(*) AS n_rows,
       count(DISTINCT (customer_name, customer_street_address, customer_zip_code,
                       customer_city, customer_state)) AS n_variants
FROM customer_extract
GROUP BY extracted_at, customer_number
HAVING count(*) > 1"""

DIMENSION_CHANGE_SUMMARY_SQL = """
WITH st AS (
  SELECT extracted_at, customer_number,
         count(DISTINCT (customer_name, customer_street_address, customer_zip_code,
                         customer_city, customer_state)) AS nv,
         any_value(customer_name) AS nm, any_value(customer_street_address) AS addr
  FROM customer_extract GROUP BY 1, 2
),
t AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS idx
  FROM (SELECT DISTINCT extracted_at FROM customer_extract)
),
s AS (SELECT st.*, t.idx FROM st JOIN t USING (extracted_at)),
cur AS (SELECT *, idx AS cmp FROM s),
prev AS (SELECT *, idx + 1 AS cmp FROM s),
pairs AS (
  SELECT coalesce(cur.cmp, prev.cmp) AS cmp,
         cur.customer_number AS c_no, prev.customer_number AS p_no,
         (cur.nv = 1 AND prev.nv = 1) AS both_clean,
         cur.nm AS c_nm, prev.nm AS p_nm, cur.addr AS c_addr, prev.addr AS p_addr
  FROM cur FULL OUTER JOIN prev
    ON cur.cmp = prev.cmp AND cur.customer_number = prev.customer_number
)
SELECT t.extracted_at,
       CAST(count(*) FILTER (WHERE c_no IS NOT NULL AND p_no IS NULL) AS BIGINT) AS new_members,
       CAST(count(*) FILTER (WHERE p_no IS NOT NULL AND c_no IS NULL) AS BIGINT) AS gone_members,
       CAST(count(*) FILTER (WHERE both_clean AND c_addr IS DISTINCT FROM p_addr) AS BIGINT)
         AS moved,
       CAST(count(*) FILTER (WHERE both_clean AND c_nm IS DISTINCT FROM p_nm) AS BIGINT)
         AS renamed
FROM t LEFT JOIN pairs ON pairs.cmp = t.idx
WHERE t.idx >= 2
GROUP BY t.extracted_at
"""

PERIODIC_LOAD_SQL = PERIODIC_LOAD_DIMENSION_SQL
