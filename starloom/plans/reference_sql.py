"""Reference SQL (DuckDB dialect) for the read-only warehouse queries.

Each constant states, in plain SQL over the operational tables registered as views
under their own names, what one query returns. The tests run them next to the Spark
jobs and compare the rows. They are written independently of the DataFrame code:
master states by ``row_number``, distinct counts by ``COUNT(DISTINCT ...)``, widened
snapshots by outer joins, and averages by exact integer cents.
"""

from __future__ import annotations

CUTOVER_END = "TIMESTAMP '2019-12-31 23:59:59.999999'"


def _state(table: str, key: str, tiebreak: str, bound: str | None) -> str:
    where = f"WHERE updated_at <= {bound}" if bound else ""
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY updated_at DESC, {tiebreak}) AS rn FROM {table} {where}) WHERE rn = 1")


def star_ctes(bound: str | None) -> str:
    """Common table expressions for master states, dimensions, lines and the fact."""
    product_tb = ("productname DESC NULLS LAST, productprice DESC NULLS LAST, "
                  "vendorid DESC NULLS LAST, categoryid DESC NULLS LAST")
    rental_tb = ("productname DESC NULLS LAST, vendorid DESC NULLS LAST, categoryid DESC NULLS LAST, "
                 "productpricedaily DESC NULLS LAST, productpriceweekly DESC NULLS LAST")
    shopper_tb = "customername DESC NULLS LAST, customerzip DESC NULLS LAST"
    return f"""
product_state AS ({_state('product', 'productid', product_tb, bound)}),
rental_state AS ({_state('rental_product', 'productid', rental_tb, bound)}),
customer_state AS ({_state('shopper', 'customerid', shopper_tb, bound)}),
dim_calendar AS (
  SELECT i + 1 AS calendar_key, CAST(DATE '2013-01-01' + CAST(i AS INTEGER) AS DATE) AS full_date,
         month(DATE '2013-01-01' + CAST(i AS INTEGER)) AS calendar_month,
         year(DATE '2013-01-01' + CAST(i AS INTEGER)) AS calendar_year,
         strftime(DATE '2013-01-01' + CAST(i AS INTEGER), '%Y%m') AS month_year
  FROM range(6000) t(i)),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY s.storeid) AS BIGINT) AS store_key, s.storeid AS store_id,
         s.storezip AS store_zip, s.regionid AS region_id, r.regionname AS region_name,
         DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
  FROM store s JOIN store_region r ON r.regionid = s.regionid),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customerid) AS BIGINT) AS customer_key, customerid AS customer_id,
         customername AS customer_name, customerzip AS customer_zip,
         DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
  FROM customer_state),
sales_members AS (
  SELECT p.productid AS product_id, p.productname AS product_name, p.vendorid AS vendor_id,
         v.vendorname AS vendor_name, p.categoryid AS category_id, c.categoryname AS category_name,
         'Sales' AS product_type
  FROM product_state p JOIN vendor v ON v.vendorid = p.vendorid JOIN category c ON c.categoryid = p.categoryid),
rental_members AS (
  SELECT p.productid AS product_id, p.productname AS product_name, p.vendorid AS vendor_id,
         v.vendorname AS vendor_name, p.categoryid AS category_id, c.categoryname AS category_name,
         'Rental' AS product_type
  FROM rental_state p JOIN vendor v ON v.vendorid = p.vendorid JOIN category c ON c.categoryid = p.categoryid),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN product_type = 'Sales' THEN 0 ELSE 1 END, product_id)
              AS BIGINT) AS product_key, *,
         DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
  FROM (SELECT * FROM sales_members UNION ALL SELECT * FROM rental_members)),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY category_id) AS BIGINT) AS category_key, category_id, category_name
  FROM (SELECT category_id, arg_max(category_name, product_key) AS category_name
        FROM dim_product GROUP BY category_id)),
dim_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region_id) AS BIGINT) AS region_key, region_id, region_name
  FROM (SELECT DISTINCT region_id, region_name FROM dim_store)),
sales_hdr AS (SELECT DISTINCT tid, customerid, storeid, tdate FROM sales_txn),
rental_hdr AS (SELECT DISTINCT tid, customerid, storeid, tdate FROM rental_txn),
sale_units AS (
  SELECT tid, productid, CAST(SUM(noofitems) AS INTEGER) AS units
  FROM (SELECT DISTINCT * FROM soldvia) GROUP BY tid, productid),
rent_units AS (
  SELECT tid, productid, rentaltype, CAST(SUM(duration) AS INTEGER) AS units
  FROM (SELECT DISTINCT * FROM rentvia) GROUP BY tid, productid, rentaltype),
lines AS (
  SELECT u.units, CAST(u.units * p.productprice AS DECIMAL(18,2)) AS revenue, 'Sales' AS revenue_source,
         'NoofUnitSold' AS measure_units, u.tid, h.customerid, h.storeid, u.productid, h.tdate
  FROM sale_units u JOIN sales_hdr h ON h.tid = u.tid JOIN product_state p ON p.productid = u.productid
  UNION ALL
  SELECT u.units,
         CAST(u.units * CASE WHEN u.rentaltype = 'D' THEN p.productpricedaily ELSE p.productpriceweekly END
              AS DECIMAL(18,2)),
         CASE WHEN u.rentaltype = 'D' THEN 'Daily Rental' ELSE 'Weekly Rental' END,
         CASE WHEN u.rentaltype = 'D' THEN 'Duration In Days' ELSE 'Duration In Weeks' END,
         u.tid, h.customerid, h.storeid, u.productid, h.tdate
  FROM rent_units u JOIN rental_hdr h ON h.tid = u.tid JOIN rental_state p ON p.productid = u.productid
  WHERE u.rentaltype IN ('D', 'W')),
fact AS (
  SELECT l.units, l.revenue, l.revenue_source, l.measure_units, l.tid, c.customer_key, s.store_key,
         p.product_key, d.calendar_key
  FROM lines l
  JOIN dim_customer c ON c.customer_id = l.customerid
  JOIN dim_store s ON s.store_id = l.storeid
  JOIN dim_product p ON p.product_id = l.productid
       AND p.product_type = CASE WHEN l.revenue_source = 'Sales' THEN 'Sales' ELSE 'Rental' END
  JOIN dim_calendar d ON d.full_date = l.tdate),
fact_kind AS (
  SELECT *, CASE WHEN revenue_source = 'Sales' THEN 'sale' ELSE 'rental' END AS kind FROM fact)"""


def _q(bound: str | None, body: str) -> str:
    return f"WITH {star_ctes(bound)}\n{body}"


def _avg(total: str, count: str) -> str:
    """Exact half-away-from-zero cents of total / count."""
    cents = f"CAST(ROUND({total} * 100) AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})) AS DECIMAL(20,0))"
            f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))")


DIM_STORE_SQL = _q(None, "SELECT * FROM dim_store")
DIM_CUSTOMER_SQL = _q(CUTOVER_END, "SELECT * FROM dim_customer")
DIM_PRODUCT_SALES_SQL = _q(CUTOVER_END, "SELECT * FROM sales_members")
DIM_PRODUCT_RENTAL_SQL = _q(CUTOVER_END, "SELECT * FROM rental_members")
DIM_PRODUCT_SQL = _q(CUTOVER_END, "SELECT * FROM dim_product")
PRICE_SALES_SQL = _q(CUTOVER_END, """
SELECT d.product_key, p.productprice AS price, 'Unit Sales Price' AS price_type,
       DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM dim_product d JOIN product_state p ON p.productid = d.product_id
WHERE d.product_type = 'Sales' AND p.productprice IS NOT NULL""")
PRICE_RENTAL_SQL = _q(CUTOVER_END, """
SELECT product_key, price, price_type,
       DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM (
  SELECT d.product_key, p.productpricedaily AS price, 'Daily Rental Price' AS price_type
  FROM dim_product d JOIN rental_state p ON p.productid = d.product_id WHERE d.product_type = 'Rental'
  UNION ALL
  SELECT d.product_key, p.productpriceweekly, 'Weekly Rental Price'
  FROM dim_product d JOIN rental_state p ON p.productid = d.product_id WHERE d.product_type = 'Rental')
WHERE price IS NOT NULL""")
DIM_CATEGORY_SQL = _q(CUTOVER_END, "SELECT * FROM dim_category")
DIM_REGION_SQL = _q(None, "SELECT * FROM dim_region")
DISTINCT_DIMENSION_MEMBERS_SQL = _q(CUTOVER_END, """
SELECT product_id, product_name, vendor_id, vendor_name, category_id, category_name, product_type,
       valid_from, valid_until, status, COUNT(*) AS copies
FROM dim_product GROUP BY ALL""")

REVENUE_LINES_SQL = _q(None, "SELECT * FROM lines")
SALES_LINES_SQL = _q(None, "SELECT * FROM lines WHERE revenue_source = 'Sales'")
DAILY_RENTAL_LINES_SQL = _q(None, "SELECT * FROM lines WHERE revenue_source = 'Daily Rental'")
WEEKLY_RENTAL_LINES_SQL = _q(None, "SELECT * FROM lines WHERE revenue_source = 'Weekly Rental'")
FACT_REVENUE_SQL = _q(None, "SELECT * FROM fact")
FACT_LOOKUP_CONTAINS_SQL = FACT_REVENUE_SQL
FACT_LOOKUP_PREFIX_SQL = FACT_REVENUE_SQL
FACT_LOOKUP_ASOF_SQL = FACT_REVENUE_SQL

_REJECTS_BODY = """
SELECT * FROM (
  SELECT c.kind, c.tid, c.productid, c.rentaltype, c.units, l.revenue,
    CASE WHEN h.tid IS NULL THEN 'no header'
         WHEN c.kind = 'rental' AND (c.rentaltype IS NULL OR c.rentaltype NOT IN ('D', 'W')) THEN 'bad rental type'
         WHEN st.productid IS NULL OR dp.product_key IS NULL THEN 'unknown product'
         WHEN dc.customer_key IS NULL THEN 'unknown customer'
         WHEN ds.store_key IS NULL THEN 'unknown store'
         WHEN cal.calendar_key IS NULL THEN 'date outside calendar' END AS reason
  FROM (SELECT 'sale' AS kind, tid, productid, CAST(NULL AS VARCHAR) AS rentaltype, units FROM sale_units
        UNION ALL SELECT 'rental', tid, productid, rentaltype, units FROM rent_units) c
  LEFT JOIN (SELECT 'sale' AS kind, * FROM sales_hdr UNION ALL SELECT 'rental', * FROM rental_hdr) h
       ON h.kind = c.kind AND h.tid = c.tid
  LEFT JOIN (SELECT 'sale' AS kind, productid FROM product_state
             UNION ALL SELECT 'rental', productid FROM rental_state) st
       ON st.kind = c.kind AND st.productid = c.productid
  LEFT JOIN dim_product dp ON dp.product_id = c.productid
       AND dp.product_type = CASE WHEN c.kind = 'sale' THEN 'Sales' ELSE 'Rental' END
  LEFT JOIN dim_customer dc ON dc.customer_id = h.customerid
  LEFT JOIN dim_store ds ON ds.store_id = h.storeid
  LEFT JOIN dim_calendar cal ON cal.full_date = h.tdate
  LEFT JOIN lines l ON l.tid = c.tid AND l.productid = c.productid
       AND l.revenue_source = CASE WHEN c.kind = 'sale' THEN 'Sales'
                                   WHEN c.rentaltype = 'D' THEN 'Daily Rental'
                                   WHEN c.rentaltype = 'W' THEN 'Weekly Rental' END)
WHERE reason IS NOT NULL"""
FACT_REJECTS_SQL = _q(None, _REJECTS_BODY)

_SNAPSHOT = f"""
SELECT store_key, calendar_key, CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
       COUNT(DISTINCT kind || '|' || tid) AS num_transactions
FROM fact_kind GROUP BY store_key, calendar_key"""
DAILY_STORE_SNAPSHOT_SQL = _q(None, f"""
SELECT store_key, calendar_key, total_revenue, num_transactions,
       {_avg('total_revenue', 'num_transactions')} AS avg_revenue
FROM ({_SNAPSHOT})""")
DAILY_STORE_SNAPSHOT_APPROX_SQL = DAILY_STORE_SNAPSHOT_SQL

TRANSACTION_TOTALS_SQL = _q(None, """
SELECT store_key, calendar_key, kind, tid, CAST(SUM(revenue) AS DECIMAL(18,2)) AS transaction_revenue
FROM fact_kind GROUP BY store_key, calendar_key, kind, tid""")

_LOCAL = """
SELECT f.store_key, f.calendar_key, CAST(SUM(f.revenue) AS DECIMAL(18,2)) AS local_revenue,
       COUNT(DISTINCT f.kind || '|' || f.tid) AS local_transactions
FROM fact_kind f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_store s ON s.store_key = f.store_key
WHERE left(c.customer_zip, 2) = left(s.store_zip, 2)
GROUP BY f.store_key, f.calendar_key"""
SNAPSHOT_LOCAL_REVENUE_SQL = _q(None, _LOCAL)

_CATEGORY_UNITS = """
SELECT f.store_key, f.calendar_key, CAST(SUM(f.units) AS BIGINT) AS category_units
FROM fact f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.revenue_source = 'Sales' AND p.category_name = 'Footwear'
GROUP BY f.store_key, f.calendar_key"""
SNAPSHOT_CATEGORY_UNITS_SQL = _q(None, _CATEGORY_UNITS)

_CATEGORY_REVENUE = """
SELECT f.store_key, f.calendar_key, CAST(SUM(f.revenue) AS DECIMAL(18,2)) AS category_revenue,
       CAST(SUM(f.units) AS BIGINT) AS category_units
FROM fact f JOIN dim_product p ON p.product_key = f.product_key
WHERE p.category_name = 'Footwear'
GROUP BY f.store_key, f.calendar_key"""
SNAPSHOT_CATEGORY_REVENUE_SQL = _q(None, _CATEGORY_REVENUE)

_HIGH_VALUE = """
SELECT store_key, calendar_key, COUNT(*) AS high_value_transactions
FROM (SELECT store_key, calendar_key, kind, tid, SUM(revenue) AS r FROM fact_kind
      GROUP BY store_key, calendar_key, kind, tid)
WHERE r > 100 GROUP BY store_key, calendar_key"""
SNAPSHOT_HIGH_VALUE_COUNT_SQL = _q(None, _HIGH_VALUE)

SNAPSHOT_WIDE_SQL = _q(None, f"""
SELECT d.store_key, d.calendar_key, d.total_revenue, d.num_transactions,
       {_avg('d.total_revenue', 'd.num_transactions')} AS avg_revenue,
       CASE WHEN l.store_key IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE l.local_revenue END AS local_revenue,
       CASE WHEN u.store_key IS NULL THEN CAST(0 AS BIGINT) ELSE u.category_units END AS category_units,
       COALESCE(h.high_value_transactions, 0) AS high_value_transactions
FROM ({_SNAPSHOT}) d
LEFT JOIN ({_LOCAL}) l ON l.store_key = d.store_key AND l.calendar_key = d.calendar_key
LEFT JOIN ({_CATEGORY_UNITS}) u ON u.store_key = d.store_key AND u.calendar_key = d.calendar_key
LEFT JOIN ({_HIGH_VALUE}) h ON h.store_key = d.store_key AND h.calendar_key = d.calendar_key""")

SNAPSHOT_LOCAL_CATEGORY_SQL = _q(None, f"""
SELECT COALESCE(l.store_key, c.store_key) AS store_key, COALESCE(l.calendar_key, c.calendar_key) AS calendar_key,
       l.local_revenue, l.local_transactions, c.category_revenue, c.category_units
FROM ({_LOCAL}) l FULL OUTER JOIN ({_CATEGORY_REVENUE}) c
  ON l.store_key = c.store_key AND l.calendar_key = c.calendar_key""")

AGG_BY_CATEGORY_SQL = _q(None, """
SELECT f.calendar_key, f.customer_key, f.store_key, c.category_key, f.revenue_source, f.measure_units,
       CAST(SUM(f.units) AS BIGINT) AS units, CAST(SUM(f.revenue) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_category c ON c.category_id = p.category_id
GROUP BY ALL""")

AGG_BY_CATEGORY_REGION_SQL = _q(None, """
SELECT f.calendar_key, f.customer_key, r.region_key, c.category_key, f.revenue_source,
       CAST(SUM(f.units) AS BIGINT) AS units, CAST(SUM(f.revenue) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_category c ON c.category_id = p.category_id
JOIN dim_store s ON s.store_key = f.store_key
JOIN dim_region r ON r.region_id = s.region_id
GROUP BY ALL""")

CATEGORY_LEVELS_SQL = _q(None, """, placed AS (
  SELECT f.*, c.category_key, r.region_key
  FROM fact f JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_category c ON c.category_id = p.category_id
  JOIN dim_store s ON s.store_key = f.store_key
  JOIN dim_region r ON r.region_id = s.region_id), levels AS (
  SELECT 'store' AS level, calendar_key, category_key, revenue_source, region_key, store_key, units, revenue FROM placed
  UNION ALL
  SELECT 'region', calendar_key, category_key, revenue_source, region_key, NULL, units, revenue FROM placed
  UNION ALL
  SELECT 'all', calendar_key, category_key, revenue_source, NULL, NULL, units, revenue FROM placed)
SELECT level, calendar_key, category_key, revenue_source, region_key, store_key,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM levels GROUP BY ALL""")

CUSTOMER_RETENTION_SQL = _q(None, """, dated AS (
  SELECT fact.customer_key, fact.revenue, c.month_year, c.calendar_year * 12 + c.calendar_month AS month
  FROM fact JOIN dim_calendar c USING (calendar_key)), firsts AS (
  SELECT *, min(month) OVER (PARTITION BY customer_key) AS first, min(month_year) OVER (PARTITION BY customer_key) AS cohort_month
  FROM dated), cohorts AS (
  SELECT cohort_month, COUNT(DISTINCT customer_key) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(month - first AS INTEGER) AS months_since, cohort_customers,
       COUNT(DISTINCT customer_key) AS active_customers, CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue
FROM firsts JOIN cohorts USING (cohort_month) GROUP BY ALL""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _q(None, """, bought AS (
  SELECT DISTINCT tid, product_key FROM fact WHERE revenue_source = 'Sales' AND units > 0), alone AS (
  SELECT product_key, COUNT(*) AS receipts FROM bought GROUP BY product_key), pairs AS (
  SELECT a.product_key AS product_key_1, b.product_key AS product_key_2, COUNT(*) AS receipts_both
  FROM bought a JOIN bought b ON a.tid = b.tid AND a.product_key < b.product_key GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT product_key_1, product_key_2, receipts_both, a.receipts AS receipts_1, b.receipts AS receipts_2,
       receipts_both * CAST((SELECT COUNT(DISTINCT tid) FROM bought) AS DOUBLE) / (a.receipts * b.receipts) AS lift
FROM pairs JOIN alone a ON a.product_key = product_key_1 JOIN alone b ON b.product_key = product_key_2""")

SNAPSHOT_RESTATEMENTS_SQL = _q(None, """, arrivals AS (
  SELECT DISTINCT tid, 'sale' AS kind, CAST(entered_at AS DATE) AS arrived FROM sales_txn UNION ALL
  SELECT DISTINCT tid, 'rental', CAST(entered_at AS DATE) FROM rental_txn), dated AS (
  SELECT f.store_key, f.calendar_key, f.revenue, a.kind, f.tid, a.arrived, a.arrived > c.full_date AS late
  FROM fact f JOIN dim_calendar c USING (calendar_key)
  JOIN arrivals a ON a.tid = f.tid AND a.kind = CASE WHEN f.revenue_source = 'Sales' THEN 'sale' ELSE 'rental' END)
SELECT store_key, calendar_key, CAST(coalesce(SUM(revenue) FILTER (NOT late), 0) AS DECIMAL(18, 2)) AS first_revenue,
       CAST(coalesce(SUM(revenue), 0) AS DECIMAL(18, 2)) AS final_revenue,
       COUNT(DISTINCT kind || ':' || tid) FILTER (late) AS late_transactions, MAX(arrived) FILTER (late) AS last_arrival
FROM dated GROUP BY store_key, calendar_key HAVING COUNT(*) FILTER (late) > 0""")

SIMILAR_PRODUCT_NAMES_SQL = _q(CUTOVER_END, """, named AS (
  SELECT product_name AS name, COUNT(*) AS members FROM dim_product WHERE product_name IS NOT NULL GROUP BY product_name), runs AS (
  SELECT DISTINCT name, substr(lower(name), CAST(i AS BIGINT), 3) AS run
  FROM (SELECT name, unnest(range(1, greatest(length(name) - 1, 2))) AS i FROM named)), sizes AS (
  SELECT name, COUNT(*) AS size FROM runs GROUP BY name), shared AS (
  SELECT a.name AS name_1, b.name AS name_2, COUNT(*) AS n FROM runs a JOIN runs b ON a.run = b.run AND a.name < b.name GROUP BY ALL)
SELECT name_1, name_2, n / (a.size + b.size - n) AS similarity, c.members AS members_1, d.members AS members_2
FROM shared JOIN sizes a ON a.name = name_1 JOIN sizes b ON b.name = name_2
JOIN named c ON c.name = name_1 JOIN named d ON d.name = name_2 WHERE n / (a.size + b.size - n) >= 0.8""")

REFERENCE_SQL = {
    "dim_store": DIM_STORE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product_sales": DIM_PRODUCT_SALES_SQL,
    "dim_product_rental": DIM_PRODUCT_RENTAL_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "price_sales": PRICE_SALES_SQL,
    "price_rental": PRICE_RENTAL_SQL,
    "dim_category": DIM_CATEGORY_SQL,
    "dim_region": DIM_REGION_SQL,
    "distinct_dimension_members": DISTINCT_DIMENSION_MEMBERS_SQL,
    "revenue_lines": REVENUE_LINES_SQL,
    "sales_lines": SALES_LINES_SQL,
    "daily_rental_lines": DAILY_RENTAL_LINES_SQL,
    "weekly_rental_lines": WEEKLY_RENTAL_LINES_SQL,
    "fact_revenue": FACT_REVENUE_SQL,
    "fact_lookup_contains": FACT_LOOKUP_CONTAINS_SQL,
    "fact_lookup_prefix": FACT_LOOKUP_PREFIX_SQL,
    "fact_rejects": FACT_REJECTS_SQL,
    "daily_store_snapshot": DAILY_STORE_SNAPSHOT_SQL,
    "transaction_totals": TRANSACTION_TOTALS_SQL,
    "snapshot_local_revenue": SNAPSHOT_LOCAL_REVENUE_SQL,
    "snapshot_category_units": SNAPSHOT_CATEGORY_UNITS_SQL,
    "snapshot_category_revenue": SNAPSHOT_CATEGORY_REVENUE_SQL,
    "snapshot_high_value_count": SNAPSHOT_HIGH_VALUE_COUNT_SQL,
    "snapshot_wide": SNAPSHOT_WIDE_SQL,
    "snapshot_local_category": SNAPSHOT_LOCAL_CATEGORY_SQL,
    "agg_by_category": AGG_BY_CATEGORY_SQL,
    "agg_by_category_region": AGG_BY_CATEGORY_REGION_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "snapshot_restatements": SNAPSHOT_RESTATEMENTS_SQL,
    "similar_product_names": SIMILAR_PRODUCT_NAMES_SQL,
}
