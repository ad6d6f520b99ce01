"""Secrets in stored texts, with a ledger of what has been scanned."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import SPANS, Span, base_spans, count_kind, found_spans, written
from shoplens.llm.store import beside
from shoplens.sources.tables import fresh_dir, table_path

#: Changes whenever a pattern below does: texts are then scanned anew.
RULES = "3"
KINDS = ["assign", "access", "hex", "private_key", "web_token", "url_password"]
KEYWORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
WEB_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]+"
URL_PASSWORD = r"(?<=://)[^\s:/@]+:[^\s:/@]+(?=@)"


def secrets_in(text: str) -> list[Span]:
    """All spans that look like secrets.

    Plain patterns: a password, token or key with its value of six characters or
    more; an access key id; a hexadecimal string of 24 digits or more.  Added to
    them: private keys, signed web tokens, and passwords in addresses.
    """
    found: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span(), True) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), True) for m in re.finditer(ACCESS, text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), True) for m in re.finditer(HEX, text)]
    for kind, sign, pattern in (
        ("private_key", "-----BEGIN", PRIVATE_KEY), ("web_token", "eyJ", WEB_TOKEN), ("url_password", "://", URL_PASSWORD)
    ):
        if sign in text:
            found += [(kind, *m.span(), False) for m in re.finditer(pattern, text)]
    return found


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``versions`` with a column ``secrets``: the spans found in each row's text.

    ``versions`` holds any number of versions of any number of paths, one per
    row; its other columns are returned as they are.  A text is known by its
    SHA-256.  The table at ``ledger`` holds the findings of every text and rule
    version scanned so far; only texts without an entry are scanned, each once,
    and entered.  The findings are then joined back to all rows with that text.
    Run it again with new versions and only new texts are read through.

    NULL texts count as empty ones; a text is searched in time proportional to its
    length.  A column of ``versions`` called ``secrets`` is kept under another name
    (:func:`~shoplens.llm.store.kept_names`).  A run that stops half-way enters nothing.
    """
    versions, spark = beside(versions, "secrets"), versions.sparkSession
    texts = versions.select(F.coalesce(text_col, F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    entries = spark.read.schema(f"blob string, rules string, secrets {SPANS}")
    once = texts.groupBy("blob").agg(F.first("text").alias("text"))
    if _exists(spark, ledger):
        once = once.join(entries.parquet(ledger).where(F.col("rules") == RULES), "blob", "left_anti")
    scanned = once.select("blob", F.lit(RULES).alias("rules"), found_spans(secrets_in, KINDS, "text").alias("secrets"))
    scanned.write.mode("append").parquet(ledger)
    known = entries.parquet(ledger).where(F.col("rules") == RULES).select(F.col("blob").alias("__blob"), "secrets")
    known = known.dropDuplicates(["__blob"])  # two runs at once may both have entered a text
    keyed = versions.withColumn("__blob", F.sha2(F.coalesce(text_col, F.lit("")), 256))
    return keyed.join(known, "__blob").drop("__blob")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, scanned with a ledger that starts empty."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    keyed = docs.select("doc_id", "text")
    found = scan_versions(keyed, fresh_dir(spark, "secrets/ledger"))
    return found.select(
        "doc_id",
        *[count_kind("secrets", kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(base_spans("secrets")), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
