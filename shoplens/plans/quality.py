"""Data-quality jobs over the stored shop tables.

Each job applies the declared rules of :mod:`shoplens.sources.schemas` and
returns violations as (table_name, key_value, column_name, n_rows); an empty
result means the tables obey the rule.  ``shop_integrity_audit`` runs them
all and stores one report; ``order_lines_quarantine_split`` and
``customer_dimension_build`` route rows to clean and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import quality as Q
from shoplens.sources import schemas as S
from shoplens.sources.tables import fresh_dir, read_table

SHOP = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]


def _first_column(table: str) -> str:
    return S.SCHEMAS[table].fields[0].name


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or held by two or more stored rows, per table."""
    return Q.union_all(
        [Q.check_primary_key(read_table(spark, data_dir, t), t, S.PRIMARY_KEYS[t]) for t in SHOP]
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, '{k}' AS column_name, COUNT(*) AS n_rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in S.PRIMARY_KEYS.items()
)


def key_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored rows disagree in some column, per table."""
    return Q.union_all(
        [Q.check_key_versions(read_table(spark, data_dir, t), t, S.PRIMARY_KEYS[t]) for t in SHOP]
    )


KEY_VERSION_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(SUM(n) AS BIGINT) AS n_rows, "
    f"COUNT(*) AS n_versions FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) >= 2"
    for t, k in S.PRIMARY_KEYS.items()
)


def email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email, ignoring case and accents, is also another
    customer's; spaces count, NULL emails are ignored."""
    customers = read_table(spark, data_dir, "shop_customers")
    return Q.check_unique(customers, "shop_customers", "customer_id", "email")


def product_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names (byte for byte) used by two or more product ids."""
    products = read_table(spark, data_dir, "shop_products")
    return Q.check_shared_value(products, "product_name", "product_id", "n_products")


PRODUCT_NAME_DUPLICATES_SQL = """
SELECT product_name, COUNT(DISTINCT product_id) AS n_products FROM shop_products
WHERE product_name IS NOT NULL GROUP BY product_name HAVING COUNT(DISTINCT product_id) >= 2
"""


def _flag_sql(table: str, flags: dict[str, str]) -> str:
    key = _first_column(table)
    parts = [
        f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, '{c}' AS column_name, "
        f"COUNT(*) AS n_rows FROM {table} WHERE {cond} GROUP BY {key}"
        for c, cond in flags.items()
    ]
    return "\nUNION ALL\n".join(parts)


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with NULL in a required column, per table, key and column."""
    return Q.union_all(
        [Q.check_not_null(read_table(spark, data_dir, t), t, _first_column(t), S.REQUIRED[t]) for t in SHOP]
    )


REQUIRED_VALUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _flag_sql(t, {c: f"{c} IS NULL" for c in cols}) for t, cols in S.REQUIRED.items()
)


def range_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a declared value range (only a definite FALSE violates)."""
    return Q.union_all(
        [Q.check_range(read_table(spark, data_dir, t), t, _first_column(t), rules) for t, rules in S.RANGES.items()]
    )


def _range_sql(column, low, low_incl, high, high_incl) -> str:
    terms = []
    if low is not None:
        terms.append(f"{column} {'>=' if low_incl else '>'} {low}")
    if high is not None:
        terms.append(f"{column} {'<=' if high_incl else '<'} {high}")
    return f"NOT ({' AND '.join(terms)})"


RANGE_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _flag_sql(t, {r[0]: _range_sql(*r) for r in rules}) for t, rules in S.RANGES.items()
)


def order_status_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status is present and not one of the four allowed values."""
    orders = read_table(spark, data_dir, "shop_orders")
    return Q.check_domain(orders, "shop_orders", "order_id", "status", S.ORDER_STATUSES)


_STATUS_LIST = ", ".join(f"'{s}'" for s in S.ORDER_STATUSES)
ORDER_STATUS_DOMAIN_VIOLATIONS_SQL = _flag_sql(
    "shop_orders", {"status": f"status IS NOT NULL AND status NOT IN ({_STATUS_LIST})"}
)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without a stored customer; lines without a stored order or product."""
    parts = []
    for child, column, parent, parent_key in S.REFERENCES:
        parts.append(
            Q.check_foreign_key(
                read_table(spark, data_dir, child), child, S.PRIMARY_KEYS[child], column,
                read_table(spark, data_dir, parent), parent_key,
            )
        )
    return Q.union_all(parts)


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, CAST({S.PRIMARY_KEYS[child]} AS BIGINT) AS key_value, '{col}' AS column_name, "
    f"COUNT(*) AS n_rows FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col}) GROUP BY {S.PRIMARY_KEYS[child]}"
    for child, col, parent, pk in S.REFERENCES
)


def type_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared width, in characters."""
    return Q.union_all(
        [Q.check_width(read_table(spark, data_dir, t), t, _first_column(t), w) for t, w in S.WIDTHS.items()]
    )


TYPE_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _flag_sql(t, {c: f"length({c}) > {n}" for c, n in w.items()}) for t, w in S.WIDTHS.items()
)

# ------------------------------------------------------------ combined audit

AUDIT_RULES = [
    ("primary_key", primary_key_violations),
    ("unique_email", email_duplicates),
    ("required", required_value_violations),
    ("range", range_rule_violations),
    ("status_domain", order_status_domain_violations),
    ("foreign_key", foreign_key_orphans),
    ("length", type_length_violations),
]


def value_rule_flags(table: str) -> dict[tuple[str, str], F.Column]:
    """(rule, column) -> violation condition for every row-level rule of ``table``."""
    flags = {("required", c): F.col(c).isNull() for c in S.REQUIRED.get(table, [])}
    for rule in S.RANGES.get(table, []):
        flags[("range", rule[0])] = Q.range_violation(*rule)
    if table == "shop_orders":
        status = F.col("status")
        flags[("status_domain", "status")] = status.isNotNull() & ~status.isin(S.ORDER_STATUSES)
    for c, n in S.WIDTHS.get(table, {}).items():
        flags[("length", c)] = F.coalesce(F.char_length(c) > F.lit(n), F.lit(False))
    return flags


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule's violations in one frame, tagged by rule.

    The row-level rules (required, range, status domain, length) of a table
    are evaluated together in one scan of it; keys, emails and references
    need their own aggregation or join.
    """
    parts = [
        Q.check_value_rules(read_table(spark, data_dir, t), t, _first_column(t), value_rule_flags(t)) for t in SHOP
    ]
    for rule, job in (("primary_key", primary_key_violations), ("unique_email", email_duplicates),
                      ("foreign_key", foreign_key_orphans)):
        parts.append(job(spark, data_dir).select(F.lit(rule).alias("rule"), *Q.VIOLATION_COLUMNS))
    return Q.union_all(parts)


def shop_integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every integrity rule and store the violation report as a table.

    Returns the stored report; an empty report means the shop tables are valid.
    """
    out_dir = out_dir or fresh_dir(spark, "shop_integrity_audit")
    integrity_report(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------ clean/quarantine splits

LINE_RULES = ["discount", "key", "order", "price", "product", "quantity"]


def classify_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines with the sorted list of rules each one breaks.

    Exact repeats collapse first; an item id left on two or more distinct
    lines breaks 'key'.  One shuffle by item id serves both steps.  Order and product existence are joins against the
    parents' distinct keys.
    """
    lines = read_table(spark, data_dir, "shop_order_items").repartition("item_id").distinct()
    lines = lines.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
    orders = read_table(spark, data_dir, "shop_orders").select("order_id").distinct().withColumn("_has_order", F.lit(True))
    products = (
        read_table(spark, data_dir, "shop_products").select("product_id").distinct().withColumn("_has_product", F.lit(True))
    )
    flagged = (
        lines.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
    )
    d = F.col("discount_pct")
    checks = {
        "key": F.col("item_id").isNull() | (F.col("_versions") > 1),
        "order": F.col("_has_order").isNull(),
        "product": F.col("_has_product").isNull(),
        "quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
        "discount": d.isNotNull() & ((d < 0) | (d > 100)),
    }
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in LINE_RULES]), lambda x: x.isNotNull())
    )
    return flagged.select(*S.ORDER_ITEMS.fieldNames(), reasons.alias("reasons"))


ORDER_LINES_QUARANTINE_SPLIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_items),
k AS (SELECT item_id, COUNT(*) AS v FROM l GROUP BY item_id),
f AS (
  SELECT l.*, [
    CASE WHEN l.discount_pct IS NOT NULL AND (l.discount_pct < 0 OR l.discount_pct > 100) THEN 'discount' END,
    CASE WHEN l.item_id IS NULL OR k.v > 1 THEN 'key' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'order' END,
    CASE WHEN COALESCE(l.unit_price <= 0, TRUE) THEN 'price' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id) THEN 'product' END,
    CASE WHEN COALESCE(l.quantity <= 0, TRUE) THEN 'quantity' END
  ] AS r
  FROM l LEFT JOIN k ON l.item_id = k.item_id)
SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct,
       list_sort(list_filter(r, lambda x: x IS NOT NULL)) AS reasons
FROM f
"""


def order_lines_quarantine_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid lines and quarantined lines (with reasons) as two tables.

    One pass writes the classified lines partitioned by ``quarantined``:
    ``<out_dir>/lines/quarantined=false`` is the valid table and
    ``quarantined=true`` the quarantine.  Returns both read back.
    """
    out_dir = out_dir or fresh_dir(spark, "order_lines_quarantine_split")
    classified = classify_order_lines(spark, data_dir).withColumn("quarantined", F.size("reasons") > 0)
    classified.write.mode("overwrite").partitionBy("quarantined").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines").select(*S.ORDER_ITEMS.fieldNames(), "reasons")


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id: the row itself when its versions agree,
    otherwise only the id (other columns NULL); plus ``n_versions``."""
    cols = S.CUSTOMERS.fieldNames()
    distinct_rows = customers.select(*cols).distinct()
    rest = [c for c in cols if c != "customer_id"]
    per_id = distinct_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(F.struct(*rest)).alias("_row")
    )
    clean = F.col("n_versions") == 1
    return per_id.select(
        "customer_id",
        *[F.when(clean, F.col(f"_row.{c}")).alias(c) for c in rest],
        "n_versions",
    )


CUSTOMER_DIMENSION_BUILD_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_customers),
g AS (SELECT customer_id, COUNT(*) AS n FROM d GROUP BY customer_id)
SELECT g.customer_id,
       CASE WHEN g.n = 1 THEN d.first_name END AS first_name,
       CASE WHEN g.n = 1 THEN d.last_name END AS last_name,
       CASE WHEN g.n = 1 THEN d.email END AS email,
       CASE WHEN g.n = 1 THEN d.city END AS city,
       CASE WHEN g.n = 1 THEN d.state END AS state,
       CASE WHEN g.n = 1 THEN d.join_date END AS join_date,
       CASE WHEN g.n = 1 THEN d.is_premium END AS is_premium,
       g.n AS n_versions
FROM g JOIN (SELECT DISTINCT ON (customer_id) * FROM d) d ON g.customer_id = d.customer_id
"""


def customer_dimension_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer dimension (clean ids) and the quarantine of ids
    whose stored versions disagree; return both read back.

    One pass writes the rows partitioned by ``in_conflict``:
    ``<out_dir>/customers/in_conflict=false`` is the dimension and
    ``in_conflict=true`` the quarantine (id and number of versions).
    """
    out_dir = out_dir or fresh_dir(spark, "customer_dimension_build")
    built = build_customer_dimension(read_table(spark, data_dir, "shop_customers"))
    built.withColumn("in_conflict", F.col("n_versions") > 1).write.mode("overwrite").partitionBy(
        "in_conflict"
    ).parquet(f"{out_dir}/customers")
    return spark.read.parquet(f"{out_dir}/customers").select(*S.CUSTOMERS.fieldNames(), "n_versions")
