"""Reference SQL (DuckDB) of the member jobs."""

from stargrain.plans.recipes_sql import ID_CARD_AUDIT_SQL

# Every path between members that share valid numbers, by repeated joins.
_GROUPS = f"""
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_number AS c, idcard FROM ({ID_CARD_AUDIT_SQL})
  WHERE failure IS NULL AND customer_number IS NOT NULL
), near AS (
  SELECT DISTINCT x.c AS a, y.c AS b FROM held x JOIN held y USING (idcard)
), linked AS (
  SELECT a, b FROM near
  UNION
  SELECT linked.a, near.b FROM linked JOIN near ON linked.b = near.a
), merged AS (
  SELECT a AS customer_number, min(b) AS kept_number, count(*) AS n_members
  FROM linked GROUP BY a HAVING count(*) > 1
)"""

MEMBER_MERGE_MAP_SQL = f"{_GROUPS} SELECT * FROM merged"

ORDERS_OF_KEPT_MEMBERS_SQL = f"""{_GROUPS}, copies AS (
  SELECT coalesce(kept_number, customer_number) AS kept, extracted_at
  FROM customer_extract LEFT JOIN merged USING (customer_number)
), gone AS (
  SELECT kept FROM copies GROUP BY kept
  HAVING max(extracted_at) < (SELECT max(extracted_at) FROM customer_extract)
)
SELECT order_number, coalesce(kept_number, customer_number) AS customer_number, product_code,
  order_date, entry_date, order_amount
FROM sales_order LEFT JOIN merged USING (customer_number)
WHERE coalesce(kept_number, customer_number, -1) NOT IN (SELECT kept FROM gone)"""
