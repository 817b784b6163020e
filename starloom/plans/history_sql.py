"""Reference SQL (DuckDB dialect) for new members, new keys and change detection.

Dimensions at the cut-over and candidates at the end of the run day are written out
directly from the change logs, independently of the DataFrame code.
"""

from __future__ import annotations

from starloom.plans.reference_sql import _state

CUTOVER_END = "TIMESTAMP '2019-12-31 23:59:59.999999'"
RUN_END = "TIMESTAMP '2020-06-30 23:59:59.999999'"
REPLAY_END = "TIMESTAMP '2024-12-31 23:59:59.999999'"
RUN_DAY = "DATE '2020-06-30'"

_PRODUCT_TB = ("productname DESC NULLS LAST, productprice DESC NULLS LAST, "
               "vendorid DESC NULLS LAST, categoryid DESC NULLS LAST")
_RENTAL_TB = ("productname DESC NULLS LAST, vendorid DESC NULLS LAST, categoryid DESC NULLS LAST, "
              "productpricedaily DESC NULLS LAST, productpriceweekly DESC NULLS LAST")
_SHOPPER_TB = "customername DESC NULLS LAST, customerzip DESC NULLS LAST"


def _members(table: str, tiebreak: str, product_type: str, bound: str) -> str:
    return f"""
  SELECT p.productid AS product_id, p.productname AS product_name, p.vendorid AS vendor_id,
         v.vendorname AS vendor_name, p.categoryid AS category_id, c.categoryname AS category_name,
         '{product_type}' AS product_type
  FROM ({_state(table, 'productid', tiebreak, bound)}) p
  JOIN vendor v ON v.vendorid = p.vendorid JOIN category c ON c.categoryid = p.categoryid"""


def _dim_product(bound: str) -> str:
    return f"""
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN product_type = 'Sales' THEN 0 ELSE 1 END, product_id)
              AS BIGINT) AS product_key, *
  FROM ({_members('product', _PRODUCT_TB, 'Sales', bound)}
        UNION ALL {_members('rental_product', _RENTAL_TB, 'Rental', bound)})"""


def _customers(bound: str) -> str:
    return _state("shopper", "customerid", _SHOPPER_TB, bound)


def _new_products(product_type: str, table: str, tiebreak: str) -> str:
    return f"""
WITH dim AS ({_dim_product(CUTOVER_END)}),
cand AS ({_members(table, tiebreak, product_type, RUN_END)})
SELECT CAST((SELECT COALESCE(MAX(product_key), 0) FROM dim) + row_number() OVER (ORDER BY product_id) AS BIGINT)
         AS product_key,
       product_id, product_name, vendor_id, vendor_name, category_id, category_name, product_type,
       {RUN_DAY} AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM cand
WHERE product_id NOT IN (SELECT product_id FROM dim WHERE product_type = '{product_type}')"""


NEW_SALES_PRODUCTS_SQL = _new_products("Sales", "product", _PRODUCT_TB)
NEW_RENTAL_PRODUCTS_SQL = _new_products("Rental", "rental_product", _RENTAL_TB)

NEW_CUSTOMERS_SQL = f"""
WITH dim AS (SELECT CAST(row_number() OVER (ORDER BY customerid) AS BIGINT) AS customer_key, customerid
             FROM ({_customers(CUTOVER_END)})),
cand AS ({_customers(RUN_END)})
SELECT CAST((SELECT COALESCE(MAX(customer_key), 0) FROM dim) + row_number() OVER (ORDER BY customerid) AS BIGINT)
         AS customer_key,
       customerid AS customer_id, customername AS customer_name, customerzip AS customer_zip,
       {RUN_DAY} AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM cand WHERE customerid NOT IN (SELECT customerid FROM dim)"""

CUSTOMER_KEYS_SQL = f"""
WITH dim AS (SELECT CAST(row_number() OVER (ORDER BY customerid) AS BIGINT) AS customer_key, customerid
             FROM ({_customers(CUTOVER_END)})),
known AS (SELECT DISTINCT customerid FROM shopper WHERE updated_at <= {REPLAY_END})
SELECT customerid AS customer_id, customer_key FROM dim
UNION ALL
SELECT customerid, CAST((SELECT COALESCE(MAX(customer_key), 0) FROM dim)
                        + row_number() OVER (ORDER BY customerid) AS BIGINT)
FROM known WHERE customerid NOT IN (SELECT customerid FROM dim)"""

SCD2_DETECT_CHANGES_SQL = f"""
WITH dim AS ({_dim_product(CUTOVER_END)}),
cand AS ({_members('product', _PRODUCT_TB, 'Sales', RUN_END)}
         UNION ALL {_members('rental_product', _RENTAL_TB, 'Rental', RUN_END)})
SELECT c.product_id, c.product_type,
       CASE WHEN d.product_key IS NULL THEN 'new' ELSE 'changed' END AS change_kind
FROM cand c LEFT JOIN dim d ON d.product_id = c.product_id AND d.product_type = c.product_type
WHERE d.product_key IS NULL
   OR c.product_name IS DISTINCT FROM d.product_name OR c.vendor_id IS DISTINCT FROM d.vendor_id
   OR c.vendor_name IS DISTINCT FROM d.vendor_name OR c.category_id IS DISTINCT FROM d.category_id
   OR c.category_name IS DISTINCT FROM d.category_name"""

HISTORY_SQL = {
    "new_sales_products": NEW_SALES_PRODUCTS_SQL,
    "new_rental_products": NEW_RENTAL_PRODUCTS_SQL,
    "new_customers": NEW_CUSTOMERS_SQL,
    "customer_keys": CUSTOMER_KEYS_SQL,
    "scd2_detect_changes": SCD2_DETECT_CHANGES_SQL,
}
