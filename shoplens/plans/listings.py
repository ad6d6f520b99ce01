"""Jobs over the product listing export (``product_listings``, all text).

The export stands for a CSV file: ``listing_csv_scan`` and
``listing_csv_cleaning`` write it as a headed CSV and read it back with a
declared schema; the other jobs profile, clean or preview the stored rows.

Missing values are NULL or one of the pandas-style missing tokens
(``shoplens.functions.text.MISSING_TOKENS``), matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import MISSING_TOKENS, comparable_decimal, parse_decimal_text
from shoplens.operators import cleaning as C
from shoplens.operators import relational as R
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.schemas import LISTINGS
from shoplens.sources.tables import fresh_dir, read_table, table_path

TABLE = "product_listings"
ORDER_KEY = "line_no"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name == "final_price" else f.dataType, True)
        for f in LISTINGS.fields
    ]
    + [T.StructField("quantity", T.IntegerType(), True), T.StructField("total_amount", T.DoubleType(), True)]
)

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TEXT_COLUMNS = [f.name for f in LISTINGS.fields if f.name != ORDER_KEY]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing export, typed as declared (every field but line_no is text)."""
    return read_table(spark, data_dir, TABLE)


def clean_listings(df: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Drop lines with a missing field or an unreadable final price, keep the
    lowest line of each group of byte-equal lines, add quantity 1 and
    total_amount = final_price * quantity."""
    cleaned = C.clean_pipeline(df, "final_price", ORDER_KEY, deduplicate=deduplicate)
    return cleaned.select(*CLEAN_SCHEMA.fieldNames())


# ------------------------------------------------------------ CSV round trips


def listing_csv_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the export as a headed CSV, read it back with the declared text
    schema (quoted line breaks included), and turn missing tokens into NULL."""
    out_dir = out_dir or fresh_dir(spark, "listing_csv_scan")
    write_csv(listings(spark, data_dir), f"{out_dir}/listings_csv")
    return C.nulls_for_missing_tokens(read_csv(spark, f"{out_dir}/listings_csv", LISTINGS))


LISTING_CSV_SCAN_SQL = "SELECT line_no, " + ", ".join(
    f"CASE WHEN {_missing_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in _TEXT_COLUMNS
) + " FROM product_listings"


def listing_csv_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the listing CSV, drop lines with missing values and repeated
    lines, add quantity and amount, and save a cleaned CSV.

    Missing counts per column before and after cleaning are stored next to
    the cleaned CSV (``missing_counts``).  Returns the cleaned CSV read back.
    """
    out_dir = out_dir or fresh_dir(spark, "listing_csv_cleaning")
    write_csv(listings(spark, data_dir), f"{out_dir}/input_csv")
    # Parse the CSV once into a columnar copy; the profile and the cleaning
    # both read that copy instead of parsing the text twice.
    read_csv(spark, f"{out_dir}/input_csv", LISTINGS).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    raw = spark.read.parquet(f"{out_dir}/parsed")
    write_csv(clean_listings(raw), f"{out_dir}/cleaned_csv")
    cleaned = read_csv(spark, f"{out_dir}/cleaned_csv", CLEAN_SCHEMA)
    before = C.profile_missing(raw).withColumn("stage", F.lit("before"))
    after = C.profile_missing(cleaned).withColumn("stage", F.lit("after"))
    before.unionByName(after).write.mode("overwrite").parquet(f"{out_dir}/missing_counts")
    return cleaned


_CLEAN_PRICE_SQL = (
    "CASE WHEN regexp_full_match(trim(final_price, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(trim(final_price, ' ') AS DOUBLE) END"
)

LISTING_CSV_CLEANING_SQL = f"""
WITH kept AS (
  SELECT MIN(line_no) AS line_no, {', '.join(_TEXT_COLUMNS)} FROM product_listings
  WHERE line_no IS NOT NULL AND {' AND '.join('NOT ' + _missing_sql(c) for c in _TEXT_COLUMNS)}
  GROUP BY {', '.join(_TEXT_COLUMNS)}),
priced AS (SELECT * REPLACE ({_CLEAN_PRICE_SQL} AS final_price) FROM kept)
SELECT *, CAST(1 AS INTEGER) AS quantity, final_price * 1 AS total_amount
FROM priced WHERE final_price IS NOT NULL
"""

# ------------------------------------------------------------ profiles


def profile_stage(df: DataFrame, stage: str) -> DataFrame:
    """One row per column of ``df``: stage, position, name, type, missing
    count, and the stage's row and column counts, from a single aggregate."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(C.missing_flag(f)).alias(f"_{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_{i}").alias("missing_count"),
            F.col("_rows").alias("n_rows"),
            F.lit(len(fields)).cast("int").alias("n_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def listing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types and missing values per column, before ('raw') and
    after ('clean') cleaning."""
    raw = listings(spark, data_dir)
    return profile_stage(raw, "raw").unionByName(profile_stage(clean_listings(raw), "clean"))


def listing_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the export as it is stored."""
    return C.profile_shape(spark.read.parquet(table_path(data_dir, "product_listings")))


LISTING_SHAPE_SQL = "SELECT COUNT(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns FROM product_listings"


def listing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the export as it is stored, with 1-based positions and Spark type names."""
    return C.profile_schema(spark.read.parquet(table_path(data_dir, "product_listings")))


def listing_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or an exact missing token) per column."""
    return C.profile_missing(listings(spark, data_dir))


LISTING_MISSING_COUNTS_SQL = "SELECT 'line_no' AS column_name, COUNT(*) FILTER (WHERE line_no IS NULL) AS missing_count FROM product_listings\n" + "".join(
    f"UNION ALL SELECT '{c}', COUNT(*) FILTER (WHERE {_missing_sql(c)}) FROM product_listings\n" for c in _TEXT_COLUMNS
)


def listing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type a type-inferring CSV reader would give each column."""
    return C.infer_types(listings(spark, data_dir))


LISTING_TYPE_INFERENCE_SQL = "SELECT 'line_no' AS column_name, 'bigint' AS inferred_type, COUNT(line_no) AS n_values FROM product_listings\n" + "".join(
    f"""UNION ALL SELECT '{c}',
  CASE WHEN COUNT(*) FILTER (WHERE NOT {_missing_sql(c)}) = 0 THEN 'double'
       WHEN bool_and(regexp_full_match({c}, '[+-]?[0-9]+')) FILTER (WHERE NOT {_missing_sql(c)}) THEN 'bigint'
       WHEN bool_and(regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')) FILTER (WHERE NOT {_missing_sql(c)}) THEN 'double'
       ELSE 'string' END,
  COUNT(*) FILTER (WHERE NOT {_missing_sql(c)}) FROM product_listings
"""
    for c in _TEXT_COLUMNS
)

# ------------------------------------------------------------ cleaning steps


def listing_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines none of whose fields is missing; nothing imputed or trimmed."""
    return C.drop_missing(listings(spark, data_dir))


LISTING_DROP_MISSING_SQL = (
    "SELECT * FROM product_listings WHERE line_no IS NOT NULL AND "
    + " AND ".join("NOT " + _missing_sql(c) for c in _TEXT_COLUMNS)
)


def listing_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per group of byte-equal lines (NULLs equal): the lowest line_no."""
    return C.drop_duplicates(listings(spark, data_dir), ORDER_KEY)


LISTING_DROP_DUPLICATES_SQL = (
    f"SELECT MIN(line_no) AS line_no, {', '.join(_TEXT_COLUMNS)} FROM product_listings "
    f"GROUP BY {', '.join(_TEXT_COLUMNS)}"
)


def listing_unit_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's number and final price with quantity 1."""
    df = listings(spark, data_dir).select(ORDER_KEY, "final_price")
    return C.constant_column(df, "quantity", 1, "int")


LISTING_UNIT_QUANTITY_SQL = "SELECT line_no, final_price, CAST(1 AS INTEGER) AS quantity FROM product_listings"


def listing_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's parsed price, quantity 1 and total amount."""
    df = listings(spark, data_dir).select(ORDER_KEY, parse_decimal_text("final_price").alias("price"))
    df = C.constant_column(df, "quantity", 1, "int")
    return C.derived_amount(df, "price", "quantity")


LISTING_TOTAL_AMOUNT_SQL = f"""
SELECT line_no, {_CLEAN_PRICE_SQL} AS price, CAST(1 AS INTEGER) AS quantity, {_CLEAN_PRICE_SQL} * 1 AS total_amount
FROM product_listings
"""


def listing_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of lines equal after trimming white space and lower-casing,
    with all missing values treated as one."""
    return C.near_duplicate_groups(listings(spark, data_dir), ORDER_KEY)


def listing_brand_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and final-price range and mean per brand (byte for byte) in the
    cleaned listing data."""
    cleaned = clean_listings(listings(spark, data_dir))
    return cleaned.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("final_price").alias("min_price"),
        F.max("final_price").alias("max_price"),
        F.avg("final_price").alias("avg_price"),
    )


LISTING_BRAND_PRICE_STATS_SQL = f"""
SELECT brand, COUNT(*) AS n_lines, MIN(final_price) AS min_price, MAX(final_price) AS max_price,
       AVG(final_price) AS avg_price
FROM ({LISTING_CSV_CLEANING_SQL}) GROUP BY brand
"""

# ------------------------------------------------------------ previews


def listing_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the export in file order."""
    return R.head_rows(listings(spark, data_dir), ORDER_KEY, n)


LISTING_FIRST_ROWS_SQL = "SELECT * FROM product_listings ORDER BY line_no LIMIT 5"


def listing_last_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` lines of the export, returned in file order."""
    return R.tail_rows(listings(spark, data_dir), ORDER_KEY, n)


LISTING_LAST_ROWS_SQL = (
    "SELECT * FROM (SELECT * FROM product_listings ORDER BY line_no DESC LIMIT 5) ORDER BY line_no"
)


def listing_category_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how deeply listings are discounted, per category.

    Over the cleaned listing lines, grouped by category byte for byte:
    n_lines; n_priced, the lines whose initial price reads as a plain
    decimal above 0; n_discounted, the priced lines whose final price is
    below the initial price; avg_discount_pct, the mean of
    (initial - final) / initial * 100 over the priced lines.
    """
    cleaned = clean_listings(listings(spark, data_dir))
    initial = parse_decimal_text("initial_price")
    priced = F.when(initial > 0, initial)
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(priced).alias("n_priced"),
        F.count_if(priced.isNotNull() & (F.col("final_price") < priced)).alias("n_discounted"),
        F.avg((priced - F.col("final_price")) / priced * 100).alias("avg_discount_pct"),
    )


LISTING_CATEGORY_DISCOUNTS_SQL = f"""
WITH c AS ({LISTING_CSV_CLEANING_SQL}),
p AS (SELECT category, final_price,
             CASE WHEN regexp_full_match(trim(initial_price, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(trim(initial_price, ' ') AS DOUBLE) END AS initial FROM c),
q AS (SELECT category, final_price, CASE WHEN initial > 0 THEN initial END AS priced FROM p)
SELECT category, COUNT(*) AS n_lines, COUNT(priced) AS n_priced,
       COUNT(*) FILTER (WHERE priced IS NOT NULL AND final_price < priced) AS n_discounted,
       AVG((priced - final_price) / priced * 100) AS avg_discount_pct
FROM q GROUP BY category
"""

# ------------------------------------------------------------ catalogue


def listing_catalogue_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the listing prices of each catalogue product, per currency, with its catalogue price.

    Repeated lines count once.  The lines that match no stored product are written to
    ``unmatched``.  Lines are counted per product, currency and price before they meet the catalogue, so a
    product with very many lines is not the work of one task.
    """
    out_dir = out_dir or fresh_dir(spark, "listing_catalogue_prices")
    number = F.regexp_extract(F.trim("product_id"), r"^(0|[1-9][0-9]*)(\.0)?\z", 1).try_cast("bigint")
    lines = listings(spark, data_dir).withColumn("_id", number)
    price = F.when((F.count("*") == F.count("unit_price")) & (F.min("unit_price") == F.max("unit_price")), F.min("unit_price"))
    catalogue = read_table(spark, data_dir, "shop_products").groupBy(F.col("product_id").alias("_id")).agg(price.alias("catalogue_price"))

    numbered = lines.where("_id is not null").join(catalogue, "_id", "left_anti")
    lines.where("_id is null").unionByName(numbered).drop("_id").write.parquet(f"{out_dir}/unmatched")

    distinct = C.drop_duplicates(lines.where("_id is not null"), ORDER_KEY)
    offers = distinct.groupBy("_id", "currency", "final_price").agg(F.count("*").alias("_n")).join(catalogue, "_id")
    offers = offers.select("*", parse_decimal_text("final_price").alias("_price"), comparable_decimal("final_price").alias("_exact"))

    def lines_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    compared = offers.groupBy(F.col("_id").alias("product_id"), "currency", "catalogue_price").agg(
        F.sum("_n").alias("n_lines"),
        lines_where(F.col("_price").isNotNull()).alias("n_priced"),
        lines_where(F.col("_exact") < F.col("catalogue_price")).alias("n_below"),
        lines_where(F.col("_exact") > F.col("catalogue_price")).alias("n_above"),
        F.min("_price").alias("lowest_price"),
        F.max("_price").alias("highest_price"),
    )
    return compared.withColumns({c: F.when(F.col("catalogue_price").isNotNull(), F.col(c)) for c in ("n_below", "n_above")})


LISTING_CATALOGUE_PRICES_SQL = f"""
WITH line AS (
  SELECT DISTINCT {", ".join(_TEXT_COLUMNS)}, {_CLEAN_PRICE_SQL} AS price, TRY_CAST(trim(final_price, ' ') AS DECIMAL(38, 10)) AS exact,
         TRY_CAST(regexp_extract(trim(product_id, ' '), '^(0|[1-9][0-9]*)(\\.0)?$', 1) AS BIGINT) AS id
  FROM product_listings),
product AS (SELECT product_id AS id, CASE WHEN COUNT(*) = COUNT(unit_price) AND MIN(unit_price) = MAX(unit_price) THEN MIN(unit_price) END AS c
            FROM shop_products GROUP BY ALL)
SELECT id AS product_id, currency, c AS catalogue_price, COUNT(*) AS n_lines, COUNT(price) AS n_priced,
       CASE WHEN c IS NOT NULL THEN COUNT(*) FILTER (WHERE price IS NOT NULL AND exact < c) END AS n_below,
       CASE WHEN c IS NOT NULL THEN COUNT(*) FILTER (WHERE price IS NOT NULL AND exact > c) END AS n_above,
       MIN(price) AS lowest_price, MAX(price) AS highest_price
FROM line JOIN product USING (id) GROUP BY id, currency, c
"""
