"""Loading delivered tables: validation, quarantine, de-duplication, merge and dimensions.

A transaction line is valid when it has a sale date, a quantity above zero,
an amount, and a type code that is ``P`` or ``R`` once trimmed and
upper-cased.  Valid lines go to the clean line table; the others go to a
quarantine table with the first rule they break.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import norm_text, sale_type
from tillroll.sources.schemas import TXN_LINES
from tillroll.sources.storage import default_target, write_table
from tillroll.sources.tables import tables

TXN_COLUMNS = TXN_LINES.fieldNames()
LINE_KEY = ["store", "register", "trannum", "seq", "saledate"]


def rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are checked; a line is quarantined with the first it breaks."""
    return [
        ("missing_date", F.col("saledate").isNull()),
        ("bad_type", sale_type("stype").isNull() | ~sale_type("stype").isin("P", "R")),
        ("missing_quantity", F.col("quantity").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("missing_amount", F.col("amt").isNull()),
    ]


def reject_reason() -> Column:
    """The first validation rule a line breaks, or NULL for a valid line."""
    expr = None
    for name, broken in rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with the type code trimmed and upper-cased; other columns unchanged."""
    return lines.where(reject_reason().isNull()).withColumn("stype", sale_type("stype")).select(*TXN_COLUMNS)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with exact copies collapsed; re-deliveries with another load time stay."""
    return valid_lines(lines).distinct()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, repeated rows kept, with the first rule they break."""
    return lines.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def _sale_month(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_month", F.date_format("saledate", "yyyy-MM"))


def ingest_txn_lines(spark: SparkSession, source, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Validate raw lines, write the clean table by sale month and the rejects to quarantine.

    Both tables are overwritten as a whole from the delivered table, so a
    rerun after a stop leaves the same tables with no row twice.  Returns
    the clean table as written.
    """
    t = tables(spark, source)
    target = target or default_target(spark, "txn_lines_clean", source)
    quarantine = quarantine or default_target(spark, "txn_lines_rejected", source)
    write_table(_sale_month(clean_lines(t.txn_lines)), target, partition_by=["sale_month"])
    write_table(rejected_lines(t.txn_lines), quarantine)
    return spark.read.schema(TXN_LINES).parquet(target).select(*TXN_COLUMNS)


INGEST_TXN_LINES_SQL = """
SELECT DISTINCT store, register, trannum, seq, saledate, sku, upper(trim(stype)) AS stype,
  quantity, orgprice, sprice, amt, loaded_at
FROM txn_lines
WHERE saledate IS NOT NULL AND quantity IS NOT NULL AND quantity > 0 AND amt IS NOT NULL
  AND upper(trim(stype)) IN ('P', 'R')
"""


def quarantine_txn_lines(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every invalid raw line with the first rule it breaks, written to the quarantine table."""
    t = tables(spark, source)
    target = target or default_target(spark, "txn_lines_quarantine", source)
    write_table(rejected_lines(t.txn_lines), target)
    return spark.read.parquet(target).select(*TXN_COLUMNS, "reason")


QUARANTINE_TXN_LINES_SQL = """
SELECT *, CASE WHEN saledate IS NULL THEN 'missing_date'
  WHEN stype IS NULL OR upper(trim(stype)) NOT IN ('P', 'R') THEN 'bad_type'
  WHEN quantity IS NULL THEN 'missing_quantity'
  WHEN quantity <= 0 THEN 'bad_quantity'
  WHEN amt IS NULL THEN 'missing_amount' END AS reason
FROM txn_lines
WHERE saledate IS NULL OR stype IS NULL OR upper(trim(stype)) NOT IN ('P', 'R')
  OR quantity IS NULL OR quantity <= 0 OR amt IS NULL
"""


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per line key: latest load, then greatest amount, then greatest quantity.

    Rows still tied differ only in other columns; the remaining columns decide,
    non-NULL values first, so the choice does not depend on arrival order.

    A single hash aggregate over a struct that sorts in that order; partial
    aggregation runs before the shuffle and no sort is needed.
    """
    rest = [c for c in TXN_COLUMNS if c not in LINE_KEY and c not in ("loaded_at", "amt", "quantity")]
    best = F.max(F.struct("loaded_at", "amt", "quantity", *rest)).alias("_best")
    return lines.groupBy(*LINE_KEY).agg(best).select(*LINE_KEY, "_best.*").select(*TXN_COLUMNS)


def merge_lines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a delivery into the current line table; newer loads replace older ones.

    Merging is idempotent, and merging deliveries one after another in load
    order gives the same table as merging them all at once.
    """
    incoming = valid_lines(batch)
    merged = incoming if current is None else current.select(*TXN_COLUMNS).unionByName(incoming)
    return latest_per_key(merged)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Version numbers under ``target`` whose write committed (``_SUCCESS`` present)."""
    jvm, fs, path = _hadoop(spark, target)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def current_month_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """For each sale month, the folder of its newest committed version."""
    jvm, fs, _ = _hadoop(spark, target)
    paths: dict[str, str] = {}
    for version in reversed(_committed_versions(spark, target)):
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(target, f"v={version}"))
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("sale_month=") and name not in paths:
                paths[name] = status.getPath().toString()
    return paths


def _read_months(spark: SparkSession, paths) -> DataFrame | None:
    paths = list(paths)
    if not paths:
        return None
    return spark.read.schema(TXN_LINES).parquet(*paths).select(*TXN_COLUMNS)


def read_current_lines(spark: SparkSession, target: str) -> DataFrame | None:
    """The merged line table as of its last committed merge, or None if there is none."""
    return _read_months(spark, current_month_paths(spark, target).values())


def upsert_lines(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge ``batch`` into the line table at ``target``, rewriting only the sale months it touches.

    The line key contains the sale date, so a line never moves between
    months and each month merges on its own.  The touched months are written
    together as the next version folder; a month's newest committed version
    is current, and untouched months stay where they are.  A stopped merge
    leaves the previous versions current, and rerunning a batch changes
    nothing, so a restart neither loses nor doubles lines.
    """
    incoming = _sale_month(valid_lines(batch))
    months = [f"sale_month={r[0]}" for r in incoming.select("sale_month").distinct().collect()]
    current = current_month_paths(spark, target)
    touched = _read_months(spark, [current[m] for m in months if m in current])
    merged = merge_lines(touched, incoming.drop("sale_month"))
    versions = _committed_versions(spark, target)
    version = (versions[-1] + 1) if versions else 1
    write_table(_sale_month(merged), os.path.join(target, f"v={version}"), partition_by=["sale_month"])
    return read_current_lines(spark, target)


def upsert_txn_lines(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Merge the delivered lines into the current line table, keeping the latest delivery of each line."""
    t = tables(spark, source)
    target = target or default_target(spark, "txn_lines_current", source)
    return upsert_lines(spark, t.txn_lines, target)


UPSERT_TXN_LINES_SQL = f"""
SELECT store, register, trannum, seq, saledate, sku, stype, quantity, orgprice, sprice, amt, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store, register, trannum, seq, saledate
                               ORDER BY loaded_at DESC, amt DESC, quantity DESC, sku DESC NULLS LAST,
                                        stype DESC NULLS LAST, orgprice DESC NULLS LAST, sprice DESC NULLS LAST) AS rn
  FROM ({INGEST_TXN_LINES_SQL})) WHERE rn = 1
"""


def normalised_catalogue(sku_info: DataFrame, dept_info: DataFrame) -> DataFrame:
    """The catalogue with trimmed upper-case brand, colour and size, and its department."""
    depts = F.broadcast(dept_info.select("dept", F.trim("deptdesc").alias("department"), F.lit(True).alias("dept_known")))
    return sku_info.join(depts, "dept", "left").select(
        "sku",
        "dept",
        F.coalesce("dept_known", F.lit(False)).alias("dept_known"),
        "department",
        "style",
        norm_text("color").alias("color"),
        norm_text("size").alias("size"),
        "vendor",
        norm_text("brand").alias("brand"),
        "packsize",
    )


def load_sku_info(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the normalised catalogue, flagging skus whose department is unknown.

    The department list is a fixed table of about sixty rows and is broadcast.
    """
    t = tables(spark, source)
    target = target or default_target(spark, "sku_info_clean", source)
    write_table(normalised_catalogue(t.sku_info, t.dept_info), target)
    return spark.read.parquet(target)


LOAD_SKU_INFO_SQL = """
SELECT s.sku, s.dept, d.dept IS NOT NULL AS dept_known, trim(d.deptdesc) AS department, s.style,
  upper(trim(s.color)) AS color, upper(trim(s.size)) AS size, s.vendor, upper(trim(s.brand)) AS brand, s.packsize
FROM sku_info s LEFT JOIN dept_info d ON s.dept = d.dept
"""


def store_dimension_frame(store_info: DataFrame, store_msa: DataFrame) -> DataFrame:
    """One row per store_info store with its market data and a city-spelling conflict flag."""
    msa = store_msa.select(
        "store", norm_text("city").alias("_msa_city"), "msa_code", "msa_pop", "msa_income", F.lit(True).alias("has_msa")
    )
    stores = store_info.select("store", norm_text("city").alias("city"), norm_text("state").alias("state"), "zip")
    return stores.join(msa, "store", "left").select(
        "store",
        "city",
        "state",
        "zip",
        "msa_code",
        "msa_pop",
        "msa_income",
        F.coalesce("has_msa", F.lit(False)).alias("has_msa"),
        F.coalesce(F.col("has_msa") & (F.col("_msa_city") != F.col("city")), F.lit(False)).alias("city_conflict"),
    )


def store_dimension(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write one store dimension from store_info and store_msa, reconciling city spellings."""
    t = tables(spark, source)
    target = target or default_target(spark, "store_dimension", source)
    write_table(store_dimension_frame(t.store_info, t.store_msa), target)
    return spark.read.parquet(target)


STORE_DIMENSION_SQL = """
SELECT s.store, upper(trim(s.city)) AS city, upper(trim(s.state)) AS state, s.zip, m.msa_code, m.msa_pop, m.msa_income,
  m.store IS NOT NULL AS has_msa,
  coalesce(m.store IS NOT NULL AND upper(trim(m.city)) <> upper(trim(s.city)), false) AS city_conflict
FROM store_info s LEFT JOIN store_msa m ON s.store = m.store
"""

__all__ = [
    "clean_lines",
    "ingest_txn_lines",
    "load_sku_info",
    "merge_lines",
    "quarantine_txn_lines",
    "store_dimension",
    "upsert_txn_lines",
]
