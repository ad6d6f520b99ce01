"""Reporting jobs over the stored shop tables.

Every job is a function of ``(spark, data_dir, **parameters)`` that reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame.  Where a
plain SQL statement states the same result, it sits next to the job as a
``*_SQL`` constant (DuckDB dialect, tables as views under their stored
names); the tests compare the two.

Scale notes
-----------
* Aggregates run as partial (map-side) plus final aggregation, so a hot key
  (the best-selling product, the marketplace customers) is combined before
  the shuffle and never lands whole in one task.
* Reports that join lines or orders to a dimension aggregate the fact table
  by the join key first and join the (much smaller) per-key result, which is
  exact because every measure is additive per key.
* Money is summed as decimal, never as double.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.pricing import as_date, price_tier
from shoplens.operators import relational as R
from shoplens.sources.tables import read_table

# ------------------------------------------------------------ flagship


def order_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per status, highest revenue first.

    Status is grouped exactly as stored (case and spaces matter, NULL is its
    own group); cancelled orders count like any other.  Ties on revenue are
    broken by status so the order is total.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    report = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        R.exact_sum("total_amount").alias("total_revenue"),
    )
    return R.sort_desc(report, "total_revenue", "status")


ORDER_STATUS_REVENUE_SQL = """
SELECT status, COUNT(*) AS order_count, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY status
ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS LAST
"""

# ------------------------------------------------------------ scans and filters


def customers_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored customer row, all columns, repeats and NULLs kept."""
    return read_table(spark, data_dir, "shop_customers")


CUSTOMERS_FULL_SCAN_SQL = "SELECT * FROM shop_customers"


def customer_name_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name, last name and city of every stored customer row."""
    return R.project(read_table(spark, data_dir, "shop_customers"), ["first_name", "last_name", "city"])


CUSTOMER_NAME_CITY_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def delivered_orders(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return R.filter_equal(read_table(spark, data_dir, "shop_orders"), "status", status)


DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def category_products_above_price(
    spark: SparkSession, data_dir: str, category: str = "Computers", price=2000
) -> DataFrame:
    """Products of one category (exact match) priced strictly above ``price``."""
    products = read_table(spark, data_dir, "shop_products")
    return R.filter_greater(R.filter_equal(products, "category", category), "unit_price", price)


CATEGORY_PRODUCTS_ABOVE_PRICE_SQL = (
    "SELECT * FROM shop_products WHERE category = 'Computers' AND unit_price > 2000"
)


def state_customers_joined_in_year(
    spark: SparkSession,
    data_dir: str,
    state: str = "Lenko",
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Customers of one state (exact match) who joined between two dates, inclusive."""
    customers = read_table(spark, data_dir, "shop_customers")
    return R.filter_between(R.filter_equal(customers, "state", state), "join_date", as_date(start), as_date(end))


STATE_CUSTOMERS_JOINED_IN_YEAR_SQL = """
SELECT * FROM shop_customers
WHERE state = 'Lenko' AND join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def orders_in_window_not_cancelled(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 8, 10),
    end: dt.date = dt.date(2024, 8, 25),
    excluded: str = "Cancelled",
) -> DataFrame:
    """Orders placed in an inclusive date window whose status is present and
    differs from ``excluded``."""
    orders = read_table(spark, data_dir, "shop_orders")
    return R.filter_not_equal(R.filter_between(orders, "order_date", as_date(start), as_date(end)), "status", excluded)


ORDERS_IN_WINDOW_NOT_CANCELLED_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def orders_since_date(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 8, 15)) -> DataFrame:
    """Orders placed on or after ``start``."""
    return R.filter_from(read_table(spark, data_dir, "shop_orders"), "order_date", as_date(start))


ORDERS_SINCE_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date >= DATE '2024-08-15'"


def customers_joined_in_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Customers who joined in one calendar year, as a range on the bare date."""
    return R.filter_year(read_table(spark, data_dir, "shop_customers"), "join_date", year)


CUSTOMERS_JOINED_IN_YEAR_SQL = """
SELECT * FROM shop_customers WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def products_in_id_list(
    spark: SparkSession, data_dir: str, product_ids: Sequence[int] = (200006, 200008)
) -> DataFrame:
    """Products whose id is in ``product_ids``."""
    return R.filter_in(read_table(spark, data_dir, "shop_products"), "product_id", product_ids)


PRODUCTS_IN_ID_LIST_SQL = "SELECT * FROM shop_products WHERE product_id IN (200006, 200008)"

# ------------------------------------------------------------ simple aggregates


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category values, byte for byte; NULL is one value."""
    return R.distinct_values(read_table(spark, data_dir, "shop_products"), ["category"])


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def total_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of stored order rows."""
    return R.count_rows(read_table(spark, data_dir, "shop_orders"), "total_orders")


TOTAL_ORDER_COUNT_SQL = "SELECT COUNT(*) AS total_orders FROM shop_orders"


def delivered_revenue(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """One row: the exact revenue of delivered orders (NULL when none has an amount)."""
    orders = R.filter_equal(read_table(spark, data_dir, "shop_orders"), "status", status)
    return orders.agg(R.exact_sum("total_amount").alias("delivered_revenue"))


DELIVERED_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS delivered_revenue
FROM shop_orders WHERE status = 'Delivered'
"""


def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean catalogue price per category, as decimal(14,6) rounded half up."""
    products = read_table(spark, data_dir, "shop_products")
    return products.groupBy("category").agg(F.avg("unit_price").alias("avg_price"))


# Exact half-up rounding of sum/count to 6 places, done in integers.
CATEGORY_AVG_PRICE_SQL = """
WITH g AS (
  SELECT category, SUM(CAST(unit_price * 100 AS BIGINT)) AS s, COUNT(unit_price) AS n
  FROM shop_products GROUP BY category)
SELECT category,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST(sign(s) * ((abs(s) * 20000 + n) // (2 * n))
            AS DECIMAL(38,0)) / 1000000 AS DECIMAL(14,6)) END AS avg_price
FROM g
"""


def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest catalogue price per category."""
    products = read_table(spark, data_dir, "shop_products")
    return products.groupBy("category").agg(
        F.max("unit_price").alias("max_price"), F.min("unit_price").alias("min_price")
    )


CATEGORY_PRICE_RANGE_SQL = """
SELECT category, MAX(unit_price) AS max_price, MIN(unit_price) AS min_price
FROM shop_products GROUP BY category
"""


def categories_avg_price_above(spark: SparkSession, data_dir: str, threshold=2000) -> DataFrame:
    """Categories whose average price is strictly above ``threshold``."""
    return category_avg_price(spark, data_dir).where(F.col("avg_price") > F.lit(threshold))


CATEGORIES_AVG_PRICE_ABOVE_SQL = f"""
SELECT * FROM ({CATEGORY_AVG_PRICE_SQL}) WHERE avg_price > 2000
"""


def delivered_vs_not_counts(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Delivered and not-delivered order counts in one pass; a NULL status
    counts in neither, and an empty table gives NULLs."""
    orders = read_table(spark, data_dir, "shop_orders")
    s = F.col("status")
    return orders.agg(
        R.count_where(s == F.lit(status)).alias("delivered_orders"),
        R.count_where(s != F.lit(status)).alias("not_delivered_orders"),
    )


DELIVERED_VS_NOT_COUNTS_SQL = """
SELECT CAST(SUM(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(SUM(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS not_delivered_orders
FROM shop_orders
"""


def product_price_tiers(spark: SparkSession, data_dir: str, low=1000, high=3000) -> DataFrame:
    """Each product's name, price and tier (Budget, Mid-Range or Premium)."""
    products = read_table(spark, data_dir, "shop_products")
    return products.select("product_name", "unit_price", price_tier("unit_price", low, high).alias("price_tier"))


_TIER_CASE = (
    "CASE WHEN unit_price < 1000 THEN 'Budget' "
    "WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END"
)

PRODUCT_PRICE_TIERS_SQL = f"SELECT product_name, unit_price, {_TIER_CASE} AS price_tier FROM shop_products"


def customer_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer row with the calendar year of its join date."""
    customers = read_table(spark, data_dir, "shop_customers")
    return customers.select("customer_id", "join_date", R.extract_year("join_date").alias("join_year"))


CUSTOMER_JOIN_YEAR_SQL = """
SELECT customer_id, join_date, CAST(year(join_date) AS INTEGER) AS join_year FROM shop_customers
"""


def customer_join_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per join year (a NULL date forms a NULL year)."""
    customers = read_table(spark, data_dir, "shop_customers")
    pairs = customers.select(R.extract_year("join_date").alias("join_year"), "customer_id").distinct()
    return pairs.groupBy("join_year").agg(F.count(F.lit(1)).alias("n_customers"))


CUSTOMER_JOIN_YEAR_COUNTS_SQL = """
SELECT CAST(year(join_date) AS INTEGER) AS join_year, COUNT(DISTINCT customer_id) AS n_customers
FROM shop_customers GROUP BY 1
"""


def monthly_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per calendar month and status."""
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.groupBy(R.month_start("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("n_orders"), R.exact_sum("total_amount").alias("revenue")
    )


MONTHLY_STATUS_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(*) AS n_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders GROUP BY 1, 2
"""


def state_city_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per (state, city), byte for byte."""
    customers = read_table(spark, data_dir, "shop_customers")
    triples = customers.select("state", "city", "customer_id").distinct()
    return triples.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_customers"))


STATE_CITY_CUSTOMER_COUNTS_SQL = """
SELECT state, city, COUNT(DISTINCT customer_id) AS n_customers FROM shop_customers GROUP BY 1, 2
"""


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units on order lines, ranked."""
    items = read_table(spark, data_dir, "shop_order_items")
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("n_lines")
    )
    ranked = R.top_k(per_product, [F.desc_nulls_last("units"), F.asc_nulls_last("product_id")], k)
    return ranked.select("rank", "product_id", "units", "n_lines").orderBy("rank")


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, units, n_lines
FROM (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS n_lines
      FROM shop_order_items GROUP BY product_id)
QUALIFY rank <= 10 ORDER BY rank
"""

# ------------------------------------------------------------ fact-to-dimension reports


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    """Order count and exact revenue per customer id (map-side combined)."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("revenue")
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct customer id: order count, exact spend, first and last order date.

    Orders are aggregated per customer before the join, so customer versions
    do not multiply orders and marketplace accounts are combined map-side.
    """
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id").distinct()
    orders = read_table(spark, data_dir, "shop_orders")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        R.exact_sum("total_amount").alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")).alias("n_orders"),
        "total_spent",
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT customer_id, COUNT(*) AS n, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS s,
                  MIN(order_date) AS f, MAX(order_date) AS l
           FROM shop_orders GROUP BY customer_id),
     c AS (SELECT DISTINCT customer_id FROM shop_customers)
SELECT c.customer_id, COALESCE(o.n, 0) AS n_orders, o.s AS total_spent,
       o.f AS first_order_date, o.l AS last_order_date
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
"""


def premium_vs_regular_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of premium, regular and unknown-premium customers."""
    pairs = read_table(spark, data_dir, "shop_customers").select("customer_id", "is_premium").distinct()
    per_customer = _orders_per_customer(read_table(spark, data_dir, "shop_orders"))
    joined = per_customer.join(pairs, "customer_id", "inner")
    return joined.groupBy("is_premium").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"), R.exact_sum("revenue").alias("revenue")
    )


PREMIUM_VS_REGULAR_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT customer_id, is_premium FROM shop_customers)
SELECT p.is_premium, COUNT(*) AS n_orders, CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN p ON o.customer_id = p.customer_id GROUP BY p.is_premium
"""


def delivered_revenue_by_state(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Delivered orders and revenue per customer state."""
    pairs = read_table(spark, data_dir, "shop_customers").select("customer_id", "state").distinct()
    delivered = R.filter_equal(read_table(spark, data_dir, "shop_orders"), "status", status)
    joined = _orders_per_customer(delivered).join(pairs, "customer_id", "inner")
    return joined.groupBy("state").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"), R.exact_sum("revenue").alias("revenue")
    )


DELIVERED_REVENUE_BY_STATE_SQL = """
WITH p AS (SELECT DISTINCT customer_id, state FROM shop_customers)
SELECT p.state, COUNT(*) AS n_orders, CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN p ON o.customer_id = p.customer_id
WHERE o.status = 'Delivered' GROUP BY p.state
"""


def _lines_per_product(items: DataFrame) -> DataFrame:
    """Per product: lines, units, gross and the net numerator (exact decimals).

    ``net_x`` is quantity * price * (100 - discount), i.e. 100 times the net
    amount, so the division happens once, at the end.
    """
    discount = F.coalesce(F.col("discount_pct"), F.lit(0))
    gross = F.col("quantity") * F.col("unit_price")
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(gross).alias("gross"),
        F.sum(gross * (F.lit(100) - discount)).alias("net_x"),
    )


def category_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, gross and net revenue per product category.

    Lines join the distinct catalogue rows of their product; a product with
    two distinct rows counts in both categories.
    """
    products = read_table(spark, data_dir, "shop_products").distinct().select("product_id", "category")
    per_product = _lines_per_product(read_table(spark, data_dir, "shop_order_items"))
    joined = per_product.join(products, "product_id", "inner")
    out = joined.groupBy("category").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross").cast("decimal(38,2)").alias("gross"),
        F.sum("net_x").alias("net_x"),
    )
    # net_x is 100 * net at scale 4, so net_x * 10^4 is net in millionths, an
    # exact integer; one conversion to double and one division give the net.
    millionths = (F.col("net_x") * F.lit(10000)).cast("decimal(38,0)")
    net = millionths.cast("double") / F.lit(1_000_000.0)
    return out.select("category", "n_lines", "units", "gross", net.alias("net"))


CATEGORY_LINE_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_products)
SELECT p.category, COUNT(*) AS n_lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS gross,
       CAST(SUM(CAST(i.quantity AS HUGEINT) * CAST(i.unit_price * 100 AS BIGINT)
                * CAST((100 - COALESCE(i.discount_pct, 0)) * 100 AS BIGINT)) AS DOUBLE) / 1000000 AS net
FROM shop_order_items i JOIN p ON i.product_id = p.product_id
GROUP BY p.category
"""


def price_tier_line_units(spark: SparkSession, data_dir: str, low=1000, high=3000) -> DataFrame:
    """Lines and units sold per catalogue price tier."""
    products = read_table(spark, data_dir, "shop_products").distinct().select("product_id", "unit_price")
    items = read_table(spark, data_dir, "shop_order_items")
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units")
    )
    joined = per_product.join(products, "product_id", "inner")
    return joined.groupBy(price_tier("unit_price", low, high).alias("price_tier")).agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("units").cast("bigint").alias("units")
    )


PRICE_TIER_LINE_UNITS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM shop_products)
SELECT {_TIER_CASE.replace('unit_price', 'p.unit_price')} AS price_tier,
       COUNT(*) AS n_lines, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM shop_order_items i JOIN p ON i.product_id = p.product_id GROUP BY 1
"""

# ------------------------------------------------------------ joins


def orders_with_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order paired with each stored row of its customer (inner join)."""
    orders = read_table(spark, data_dir, "shop_orders").alias("o")
    customers = read_table(spark, data_dir, "shop_customers").alias("c")
    joined = orders.join(customers, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
    return joined.select("o.order_id", "o.order_date", "c.first_name", "c.last_name", "o.total_amount")


ORDERS_WITH_CUSTOMER_NAMES_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def _customers_and_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, data_dir, "shop_customers").select("customer_id", "first_name")
    orders = read_table(spark, data_dir, "shop_orders").select("customer_id", "order_id", "total_amount")
    return customers, orders


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with each of its orders; customers without orders
    get NULL order columns.  A marketplace account may hold a large share of
    all orders, so the join is built from skew-splittable parts
    (:func:`shoplens.operators.relational.outer_join_parts`)."""
    return R.left_outer_join(*_customers_and_orders(spark, data_dir), "customer_id")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, o.order_id, o.total_amount
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customers_right_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's first name where the customer exists
    (right outer join, customers on the left).  Adaptive execution splits a
    customer with very many orders, as these are on the preserved side."""
    customers, orders = _customers_and_orders(spark, data_dir)
    joined = customers.join(orders, "customer_id", "right")
    return joined.select("order_id", "customer_id", "first_name", "total_amount")


CUSTOMERS_RIGHT_JOIN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.first_name, o.total_amount
FROM shop_customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customers_full_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of customers and orders; unmatched rows of both sides
    kept (customer_id from the customer, else from the order)."""
    return R.full_outer_join(*_customers_and_orders(spark, data_dir), "customer_id")


CUSTOMERS_FULL_JOIN_ORDERS_SQL = """
SELECT COALESCE(c.customer_id, o.customer_id) AS customer_id, c.first_name, o.order_id, o.total_amount
FROM shop_customers c FULL OUTER JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customer_order_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full outer join simulated as the distinct union of a left and a right join.

    The left join's rows are the matched pairs plus customers without
    orders; the right join's rows are the same pairs plus orders without a
    customer.  Both are built from one set of join parts, so the matched
    pairs are computed once and the union removes the repeated rows.
    """
    customers, orders = _customers_and_orders(spark, data_dir)
    matched, customers_only, orders_only = R.outer_join_parts(customers, orders, "customer_id")
    columns = ["customer_id", "first_name", "order_id", "total_amount"]
    no_order = [F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("decimal(12,2)").alias("total_amount")]
    left = matched.select(*columns).unionByName(customers_only.select("customer_id", "first_name", *no_order))
    right = matched.select(*columns).unionByName(
        orders_only.select("customer_id", F.lit(None).cast("string").alias("first_name"), "order_id", "total_amount")
    )
    return R.union_distinct(left, right)


CUSTOMER_ORDER_UNION_DISTINCT_SQL = f"""
{CUSTOMERS_WITH_ORDERS_SQL}
UNION
SELECT customer_id, first_name, order_id, total_amount FROM ({CUSTOMERS_RIGHT_JOIN_ORDERS_SQL})
"""


def order_lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with its order id, product name, quantity, the line's
    own price and discount (inner joins on order and product)."""
    orders = read_table(spark, data_dir, "shop_orders").alias("o")
    items = read_table(spark, data_dir, "shop_order_items").alias("i")
    products = read_table(spark, data_dir, "shop_products").alias("p")
    joined = orders.join(items, F.col("o.order_id") == F.col("i.order_id"), "inner").join(
        products, F.col("i.product_id") == F.col("p.product_id"), "inner"
    )
    return joined.select("o.order_id", "p.product_name", "i.quantity", "i.unit_price", "i.discount_pct")


ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_orders o JOIN shop_order_items i ON o.order_id = i.order_id
JOIN shop_products p ON i.product_id = p.product_id
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with no order, and their number of distinct stored rows.

    The anti-join runs first, against the distinct ordering ids (a hot
    customer is one row there), so only customers without orders reach the
    whole-row de-duplication.
    """
    buyers = read_table(spark, data_dir, "shop_orders").select("customer_id").distinct()
    idle = read_table(spark, data_dir, "shop_customers").join(buyers, "customer_id", "left_anti")
    return idle.distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_versions"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, COUNT(*) AS n_versions FROM (SELECT DISTINCT * FROM shop_customers) c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
GROUP BY customer_id
"""

# ------------------------------------------------------------ estimates


def distinct_buyers_per_product_approx(
    spark: SparkSession, data_dir: str, rsd: float | None = None
) -> DataFrame:
    """Distinct customers per product, exact by default (well within the 5%
    bound) or estimated with HyperLogLog++ when ``rsd`` is given.

    There are many products and most have few buyers, so a fixed-size sketch
    per product (about 13 KB at rsd 0.01) outweighs the (product, customer)
    pairs it would replace.  The exact form de-duplicates pairs first, hashed
    on both columns so the best seller's buyers spread over all tasks, then
    counts per product with map-side partial counts.
    """
    items = read_table(spark, data_dir, "shop_order_items").select("order_id", "product_id")
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "customer_id")
    joined = items.join(orders, "order_id", "inner")
    if rsd is not None:
        return joined.groupBy("product_id").agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
        )
    pairs = joined.select("product_id", "customer_id").distinct()
    return pairs.groupBy("product_id").agg(F.count("customer_id").cast("double").alias("approx_buyers"))


def distinct_customers_per_state_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per state (HyperLogLog++).

    Customer-state pairs are narrowed with a semi-join to ids that ordered,
    then sketched per state.  States are few and customers many, so each
    task emits one small sketch per state and the sketches merge map-side;
    ``rsd`` 0.01 keeps the 5% bound five standard errors away.
    """
    pairs = read_table(spark, data_dir, "shop_customers").select("customer_id", "state").distinct()
    buyers = read_table(spark, data_dir, "shop_orders").select("customer_id").distinct()
    ordering = pairs.join(buyers, "customer_id", "left_semi")
    return ordering.groupBy("state").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def category_price_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of catalogue price per category.

    ``percentile_approx`` returns a stored value whose rank is within
    ``1/accuracy`` of the target; prices come from distinct catalogue rows.
    """
    products = read_table(spark, data_dir, "shop_products").distinct().where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    out = products.groupBy("category").agg(q.alias("q"), F.count(F.lit(1)).alias("n_prices"))
    return out.select(
        "category",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        "n_prices",
    )

# ------------------------------------------------------------ reconciliation


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order totals against the amounts of their lines.

    Totals are stored values and need not match the lines; this report shows
    by how much they differ.  One row per distinct (order_id, total_amount)
    of the stored orders that has at least one stored line: n_lines,
    lines_gross (sum of quantity * line price), lines_net (after discount,
    NULL discount read as 0, rounded half up to cents) and the two gaps
    (total minus lines).  Lines are aggregated per order before the join.
    """
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "total_amount").distinct()
    items = read_table(spark, data_dir, "shop_order_items")
    gross = F.col("quantity") * F.col("unit_price")
    discount = F.coalesce(F.col("discount_pct"), F.lit(0))
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(gross).cast("decimal(38,2)").alias("lines_gross"),
        F.sum(gross * (F.lit(100) - discount)).alias("_net_x"),
    )
    joined = orders.join(per_order, "order_id", "inner")
    net = F.round(F.col("_net_x") * F.lit(0.01).cast("decimal(2,2)"), 2).cast("decimal(38,2)")
    return joined.select(
        "order_id",
        "total_amount",
        "n_lines",
        "lines_gross",
        net.alias("lines_net"),
        (F.col("total_amount") - F.col("lines_gross")).cast("decimal(38,2)").alias("gross_gap"),
        (F.col("total_amount") - net).cast("decimal(38,2)").alias("net_gap"),
    )


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
l AS (SELECT order_id, COUNT(*) AS n_lines,
             CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS lines_gross,
             SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS BIGINT)
                 * CAST((100 - COALESCE(discount_pct, 0)) * 100 AS BIGINT)) AS net_x
      FROM shop_order_items GROUP BY order_id),
j AS (SELECT o.order_id, o.total_amount, l.n_lines, l.lines_gross,
             CAST(CAST(sign(l.net_x) * ((abs(l.net_x) + 5000) // 10000) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
               AS lines_net
      FROM o JOIN l ON o.order_id = l.order_id)
SELECT order_id, total_amount, n_lines, lines_gross, lines_net,
       CAST(total_amount - lines_gross AS DECIMAL(38,2)) AS gross_gap,
       CAST(total_amount - lines_net AS DECIMAL(38,2)) AS net_gap
FROM j
"""
