"""Customers who hold several accounts, and emails that are likely misspelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import with_fold_key
from shoplens.operators.graph import components
from shoplens.sources.tables import fresh_dir, read_table


def customer_emails(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) with emails in plain form: case-folded, accents removed, NULL left out."""
    known = customers.where("email is not null").select("customer_id", F.col("email").alias("_raw")).distinct()
    return with_fold_key(known, "_raw", "email").select("customer_id", "email").distinct()


def one_typo_apart(a: str, b: str) -> Column:
    """Whether two texts differ by one character added, left out or replaced, or by two neighbours swapped."""
    swapped = F.expr(
        f"exists(sequence(1, char_length({a})), i -> "
        f"concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})"
    )
    edits = F.levenshtein(a, b)
    return (edits == 1) | ((edits == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def typo_pairs(values: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b), a before b, of the distinct texts in ``column`` that are one typing error apart.

    Every text is listed under itself and under each text that is left when one of
    its characters is deleted.  Two texts one error apart always share an entry, and an entry holds only texts
    of nearly the same spelling, however common their beginnings or ends are.  What shares an entry is then compared.

    There are as many entries as characters, far more than Spark expects of the texts' size.  So it is told to
    merge them, as it would otherwise send all of them to every task.
    """
    whole = f"transform(sequence(0, char_length({column})), i -> concat(left({column}, i - 1), substr({column}, i + 1)))"
    entries = f"array_distinct(transform({whole}, t -> xxhash64(t)))"
    listed = values.select(column).distinct().select(F.col(column).alias("a"), F.explode(F.expr(entries)).alias("entry"))
    met = listed.hint("merge").join(listed.withColumnRenamed("a", "b"), "entry").where("a < b")
    return met.where(one_typo_apart("a", "b")).select("a", "b").distinct()


def email_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails that are one typing error apart, with the number of customers who use each."""
    emails = customer_emails(read_table(spark, data_dir, "shop_customers")).groupBy("email").agg(F.count("*").alias("n"))
    pairs = typo_pairs(emails, "email").toDF("email", "near_email")
    pairs = pairs.join(emails.withColumnRenamed("n", "n_customers"), "email")
    return pairs.join(emails.toDF("near_email", "n_near_customers"), "near_email").select(
        "email", "near_email", "n_customers", "n_near_customers"
    )


def shared_email_links(emails: DataFrame, parts: int = 64) -> DataFrame:
    """Links (a, b) that join all customers of each email; ``emails`` has (customer_id, email).

    The customers of an email are dealt into ``parts``.  Each is linked with the smallest of its part, and these with the
    smallest of all, so that an email used by very many customers is not the work of one task.
    """
    dealt = emails.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts)))
    near = dealt.select("email", "customer_id", F.min("customer_id").over(Window.partitionBy("email", "part")).alias("least"))
    heads = dealt.groupBy("email", "part").agg(F.min("customer_id").alias("customer_id"))
    far = heads.select("customer_id", F.min("customer_id").over(Window.partitionBy("email")).alias("least"))
    return near.select("customer_id", "least").union(far).toDF("a", "b")


def customer_accounts_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers who share an email, directly or over others, into the account of the smallest id.

    Writes ``orders``, every stored order under its customer's account (orders of unknown customers
    unchanged), and returns the account of each customer with its numbers of customers and orders.
    """
    out_dir = out_dir or fresh_dir(spark, "customer_accounts_merge")
    customers, orders = (read_table(spark, data_dir, t) for t in ("shop_customers", "shop_orders"))
    merged = components(shared_email_links(customer_emails(customers))).toDF("customer_id", "account_id")
    ids = customers.select("customer_id").distinct()
    accounts = ids.join(merged, "customer_id", "left").withColumn("account_id", F.coalesce("account_id", "customer_id"))
    accounts.write.parquet(f"{out_dir}/accounts")
    accounts = spark.read.parquet(f"{out_dir}/accounts")

    moved = orders.join(accounts, "customer_id", "left").withColumn("customer_id", F.coalesce("account_id", "customer_id"))
    moved.select(*orders.columns).write.parquet(f"{out_dir}/orders")
    sizes = accounts.groupBy("account_id").agg(F.count("*").alias("n_customers"))
    placed = spark.read.parquet(f"{out_dir}/orders").select(F.col("customer_id").alias("account_id"), "order_id").distinct()
    totals = sizes.join(placed.groupBy("account_id").agg(F.count("*").alias("n_orders")), "account_id", "left")
    totals.fillna(0, "n_orders").write.parquet(f"{out_dir}/totals")
    return accounts.join(spark.read.parquet(f"{out_dir}/totals"), "account_id").select("customer_id", "account_id", "n_customers", "n_orders")
