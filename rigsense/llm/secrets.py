"""Credentials in text, scanned once per distinct text and rule version.

The scanner keeps a ledger of blobs: a text is addressed by the SHA-256 of its
content, and the ledger records, for each blob and version of the rules, what
was found.  A run scans only pairs that the ledger does not hold yet, adds
them, and joins the findings back to every path and version with that content.
Scanning the whole history of a repository then costs one scan per distinct
file content, and a new day's crawl costs only its new texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.spans import find_spans, span_list
from rigsense.llm.tables import documents
from rigsense.session import list_dir, run_folder

# Raise this whenever a pattern or check below changes: every blob is then scanned again.
RULES_VERSION = "1"

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""[A-Za-z0-9+/_.=-]+""")
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]+"
# Shorter runs would be dropped anyway, so they are not matched at all.
HEX = r"[0-9a-f]{24,}"

LEDGER = ("blob string, rules string, n_assign long, n_access long, n_hex long, spans string")


def secret_spans(text: Column) -> list[tuple[str, Column]]:
    """Spans of each kind: ``assign`` (a named secret with a value of six or more
    characters), ``access`` (a cloud access key id) and ``hex`` (24 or more
    hexadecimal digits)."""
    assigned = F.filter(find_spans(text, ASSIGN),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 6)
    access = F.filter(find_spans(text, ACCESS), lambda s: F.length(s["value"]) >= 20)
    return [("assign", assigned), ("access", access), ("hex", find_spans(text, HEX))]


def scan_blobs(docs: DataFrame, ledger: str, path_cols: Sequence[str] = ("doc_id",),
               text_col: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """Secrets of every row: ``path_cols``, n_assign, n_access, n_hex,
    base_sha256, spans.

    ``ledger`` is a folder of Parquet files that this function creates and adds
    to; one writer at a time.  A null text counts as empty, repeated rows each
    get their row, and other input columns are ignored."""
    spark = docs.sparkSession
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    blob = F.sha2(text, 256)
    known = spark.read.schema(LEDGER).parquet(ledger) if list_dir(spark, ledger) else None
    blobs = docs.select(blob.alias("blob"), text.alias("text"))
    if known is not None:
        blobs = blobs.join(known.where(F.col("rules") == rules), "blob", "left_anti")
    unseen = blobs.dropDuplicates(["blob"])
    kinds = secret_spans(F.col("text"))
    found = unseen.select("blob", *[spans.alias(kind) for kind, spans in kinds])
    found = found.select("blob", F.lit(rules).alias("rules"),
                         *[F.size(kind).cast("long").alias(f"n_{kind}") for kind, _ in kinds],
                         span_list([(kind, F.col(kind)) for kind, _ in kinds]).alias("spans"))
    found.write.mode("append").parquet(ledger)

    ledger_rows = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules).drop("rules")
    paths = docs.select(F.struct(*[docs[f"`{c}`"] for c in path_cols]).alias("path"), blob.alias("blob"))
    return paths.join(ledger_rows, "blob").select(
        "path.*", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def secret_findings(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document.  Without ``ledger``, a new one is begun, so
    that every distinct text is scanned."""
    return scan_blobs(documents(spark, root), ledger or run_folder(spark, "secret-ledger"))
