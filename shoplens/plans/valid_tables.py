"""Shop tables in which every declared rule holds.

Rejections spread from parents to children: a rejected customer takes its
orders along, and these their lines.  So the tables are built in the order of
their references, each against the valid keys of the ones before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality as Q
from shoplens.operators.relational import only_listed
from shoplens.plans.quality import SHOP, value_rule_flags
from shoplens.sources import schemas as S
from shoplens.sources.tables import fresh_dir, read_table, stored, table_path

#: Reasons for which a row is rejected by itself, and the rule behind each.
ROW_REASONS = {"required": "required", "range": "range", "status": "status_domain", "length": "length"}


def checked_keys(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per key of ``table``: the key, ``row`` (its only version, if it has one) and the sorted ``reasons``.

    ``parents`` has the valid keys for each column that refers to another table.
    Rows and the faults found in joins are added up by key together, in one shuffle.
    Repeated rows are combined before it, so a key may be repeated at will.
    """
    key, columns = S.PRIMARY_KEYS[table], S.SCHEMAS[table].fieldNames()
    flags = value_rule_flags(table)
    broken = {reason: F.greatest(F.lit(False), F.lit(False), *[c for (r, _), c in flags.items() if r == rule]) for reason, rule in ROW_REASONS.items()}
    found = [rows.select(F.col(key).alias("key_value"), F.struct(*columns).alias("row"), *[c.alias(r) for r, c in broken.items()])]
    if "email" in columns:
        found.append(Q.check_unique(rows, table, key, "email").select("key_value", F.lit(True).alias("email")))
    for column, valid in parents.items():
        # orphans are looked for among the distinct references, which are far fewer than the rows
        refs = rows.select(column).where(F.col(column).isNotNull()).distinct()
        orphans = stored(refs.join(valid.toDF(column), column, "left_anti"), "valid_tables/orphans")
        lost = only_listed(rows.select(F.col(key).alias("key_value"), column), column, orphans, column).join(orphans, column)
        found.append(lost.select("key_value", F.lit(True).alias("parent")))
    marked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    reasons = [r for r in marked.columns if r not in ("key_value", "row")]
    keyed = marked.groupBy("key_value").agg(F.min("row").alias("row"), F.max("row").alias("other"), *[F.max(r).alias(r) for r in reasons])
    given = {r: F.col(r) for r in reasons} | {"versions": F.col("row") != F.col("other"), "required": F.col("required") | F.col("key_value").isNull()}
    return keyed.select("key_value", "row", F.array_compact(F.array(*[F.when(given[r], F.lit(r)) for r in sorted(given)])).alias("reasons"))


def build_valid_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the valid rows of the four shop tables, and set the others aside.

    ``<out_dir>/<table>.parquet`` gets one row for each key without a fault, so the folder can
    be read like any folder of shop tables.  ``<out_dir>/quarantine/<table>.parquet`` gets
    every stored row of the rejected keys with the ``reasons``.  Returns the
    rejected keys as (table_name, key_value, reasons).
    """
    spark, rejected = next(iter(tables.values())).sparkSession, []
    for table in SHOP:
        parents = {
            column: spark.read.schema(S.SCHEMAS[parent]).parquet(table_path(out_dir, parent)).select(parent_key)
            for child, column, parent, parent_key in S.REFERENCES
            if child == table
        }
        checked = checked_keys(tables[table], table, parents)
        checked.write.parquet(f"{out_dir}/checked/{table}")
        checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked/{table}")
        checked.where(F.size("reasons") == 0).select("row.*").write.parquet(table_path(out_dir, table))
        faulty = checked.where(F.size("reasons") > 0).select("key_value", "reasons")
        rows = only_listed(tables[table], S.PRIMARY_KEYS[table], faulty, "key_value")
        rows = rows.join(faulty, F.col(S.PRIMARY_KEYS[table]).eqNullSafe(F.col("key_value"))).drop("key_value")
        rows.write.parquet(table_path(f"{out_dir}/quarantine", table))
        rejected.append(faulty.select(F.lit(table).alias("table_name"), "key_value", "reasons"))
    return Q.union_all(rejected)


def shop_valid_tables_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write shop tables that obey every declared rule, and return the rejected keys with their reasons."""
    return build_valid_tables({t: read_table(spark, data_dir, t) for t in SHOP}, out_dir or fresh_dir(spark, "shop_valid_tables_build"))
