"""Load quality: defect counts, orphan references, duplicate deliveries and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.codes import sale_type
from tillroll.sources.schemas import TXN_LINES
from tillroll.sources.tables import tables

LINE_KEY = ["store", "register", "trannum", "seq", "saledate"]
TXN_COLUMNS = TXN_LINES.fieldNames()


def _unpivot(row: DataFrame, label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into (label, value) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in row.columns)
    return row.selectExpr(f"stack({len(row.columns)}, {pairs}) AS ({label}, {value})")


def data_quality_report(spark: SparkSession, source) -> DataFrame:
    """One row per defect check with its violation count (0 if none); every check always present."""
    t = tables(spark, source)
    lines = t.txn_lines
    st = sale_type("stype")
    trimmed = F.trim("stype")
    row_checks = {
        "txn_null_date": F.col("saledate").isNull(),
        "txn_null_quantity": F.col("quantity").isNull(),
        "txn_null_amt": F.col("amt").isNull(),
        "txn_null_sprice": F.col("sprice").isNull(),
        "txn_bad_type": st.isNull() | ~st.isin("P", "R"),
        "txn_lower_type": trimmed.isin("p", "r"),
    }
    # Dealt out by line key once, the lines need no further exchange for either grouping.
    distinct_rows = lines.repartition(*LINE_KEY).groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*LINE_KEY).agg(
        *[F.sum(F.when(found, F.col("_n")).otherwise(0)).alias(name) for name, found in row_checks.items()],
        (F.sum("_n") - F.count(F.lit(1))).alias("txn_exact_copies"),
        F.when(F.min("loaded_at") < F.max("loaded_at"), 1).otherwise(0).alias("txn_redelivered_keys"),
    )
    line_checks = per_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*row_checks, "txn_exact_copies", "txn_redelivered_keys"]]
    )
    sku_checks = t.sku_info.agg(
        F.count(F.when(F.col("color").isNull(), 1)).alias("sku_null_color"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("sku_null_size"),
        F.count(F.when(F.col("vendor").isNull(), 1)).alias("sku_null_vendor"),
    )
    stock = t.sku_stock
    stock_checks = stock.agg(
        F.count(F.when(F.col("retail").isNull(), 1)).alias("stock_null_retail"),
        F.count(F.when(F.col("cost") > F.col("retail"), 1)).alias("stock_cost_above_retail"),
    )
    stock_copies = (
        stock.groupBy(*stock.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).alias("stock_exact_copies"))
    )
    no_msa = (
        t.store_info.select("store")
        .join(t.store_msa.select("store"), "store", "left_anti")
        .agg(F.count(F.lit(1)).alias("store_without_msa"))
    )
    parts = [line_checks, sku_checks, stock_copies, stock_checks, no_msa]
    rows = [_unpivot(p, "check", "violations") for p in parts]
    return reduce(DataFrame.unionByName, rows).select("check", F.col("violations").cast("long"))


DATA_QUALITY_REPORT_SQL = """
SELECT 'txn_null_date' AS "check", count(*) FILTER (WHERE saledate IS NULL) AS violations FROM txn_lines
UNION ALL SELECT 'txn_null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM txn_lines
UNION ALL SELECT 'txn_null_amt', count(*) FILTER (WHERE amt IS NULL) FROM txn_lines
UNION ALL SELECT 'txn_null_sprice', count(*) FILTER (WHERE sprice IS NULL) FROM txn_lines
UNION ALL SELECT 'txn_bad_type', count(*) FILTER (WHERE stype IS NULL OR upper(trim(stype)) NOT IN ('P', 'R')) FROM txn_lines
UNION ALL SELECT 'txn_lower_type', count(*) FILTER (WHERE trim(stype) IN ('p', 'r')) FROM txn_lines
UNION ALL SELECT 'txn_exact_copies', (SELECT count(*) FROM txn_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_lines))
UNION ALL SELECT 'txn_redelivered_keys', count(*) FROM (
  SELECT store, register, trannum, seq, saledate FROM txn_lines GROUP BY ALL HAVING count(DISTINCT loaded_at) > 1)
UNION ALL SELECT 'sku_null_color', count(*) FILTER (WHERE color IS NULL) FROM sku_info
UNION ALL SELECT 'sku_null_size', count(*) FILTER (WHERE size IS NULL) FROM sku_info
UNION ALL SELECT 'sku_null_vendor', count(*) FILTER (WHERE vendor IS NULL) FROM sku_info
UNION ALL SELECT 'stock_exact_copies', (SELECT count(*) FROM sku_stock) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_stock))
UNION ALL SELECT 'stock_null_retail', count(*) FILTER (WHERE retail IS NULL) FROM sku_stock
UNION ALL SELECT 'stock_cost_above_retail', count(*) FILTER (WHERE cost > retail) FROM sku_stock
UNION ALL SELECT 'store_without_msa', count(*) FROM store_info s WHERE NOT EXISTS (SELECT 1 FROM store_msa m WHERE m.store = s.store)
"""


def _orphans(kind: str, keyed_counts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Rows and distinct keys of ``keyed_counts`` (key, _n) whose key is missing from ``dimension``."""
    missing = keyed_counts.join(dimension.select(key).distinct(), key, "left_anti")
    return missing.agg(
        F.lit(kind).alias("kind"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def orphan_reference_report(spark: SparkSession, source) -> DataFrame:
    """Counts of references that point at nothing in their dimension table.

    Fact rows are counted per key before the anti join, so the join sees one
    row per distinct key.
    """
    t = tables(spark, source)

    def per_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))

    parts = [
        _orphans("txn_sku_not_in_catalogue", per_key(t.txn_lines, "sku"), t.sku_info, "sku"),
        _orphans("txn_store_not_in_store_info", per_key(t.txn_lines, "store"), t.store_info, "store"),
        _orphans("sku_dept_not_in_dept_info", per_key(t.sku_info, "dept"), t.dept_info, "dept"),
        _orphans("stock_sku_not_in_catalogue", per_key(t.sku_stock, "sku"), t.sku_info, "sku"),
    ]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'txn_sku_not_in_catalogue' AS kind, count(*) AS rows, count(DISTINCT sku) AS distinct_keys
FROM txn_lines t WHERE NOT EXISTS (SELECT 1 FROM sku_info s WHERE s.sku = t.sku)
UNION ALL SELECT 'txn_store_not_in_store_info', count(*), count(DISTINCT store)
FROM txn_lines t WHERE NOT EXISTS (SELECT 1 FROM store_info s WHERE s.store = t.store)
UNION ALL SELECT 'sku_dept_not_in_dept_info', count(*), count(DISTINCT dept)
FROM sku_info s WHERE NOT EXISTS (SELECT 1 FROM dept_info d WHERE d.dept = s.dept)
UNION ALL SELECT 'stock_sku_not_in_catalogue', count(*), count(DISTINCT sku)
FROM sku_stock k WHERE NOT EXISTS (SELECT 1 FROM sku_info s WHERE s.sku = k.sku)
"""


def duplicate_line_report(spark: SparkSession, source) -> DataFrame:
    """Line keys delivered more than once, how often, and whether the copies disagree.

    Copies disagree when any column other than the load time differs, two
    NULLs counting as equal.  Tested with the least and greatest 64-bit hash
    of these columns, which keeps the aggregates small and free of sorts.
    """
    lines = tables(spark, source).txn_lines.where(F.col("saledate").isNotNull())
    others = [c for c in TXN_COLUMNS if c not in LINE_KEY and c != "loaded_at"]
    # The hash passes over NULLs, so it also takes which columns are NULL.
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    # Dealt out by line key once, the lines need no further exchange for either grouping.
    rows = lines.select(*LINE_KEY, "loaded_at", content.alias("_content")).repartition(*LINE_KEY)
    per_load = rows.groupBy(*LINE_KEY, "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_content").alias("_least"), F.max("_content").alias("_greatest")
    )
    return (
        per_load.groupBy(*LINE_KEY)
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.min("_least") != F.max("_greatest")).alias("conflicting"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_LINE_REPORT_SQL = """
SELECT store, register, trannum, seq, saledate, count(*) AS copies, count(DISTINCT loaded_at) AS loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT (sku, stype, quantity, orgprice, sprice, amt)) > 1 AS conflicting
FROM txn_lines WHERE saledate IS NOT NULL
GROUP BY store, register, trannum, seq, saledate HAVING count(*) > 1
"""


def late_arrival_report(spark: SparkSession, source, late_after_days: int = 2) -> DataFrame:
    """Per load day: lines that arrived, and how many belong to sale days long past."""
    lines = tables(spark, source).txn_lines
    load_day = F.to_date("loaded_at")
    lag = F.datediff(load_day, F.col("saledate"))
    return lines.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("saledate").alias("dated_lines"),
        F.count(F.when(lag > late_after_days, 1)).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
        F.min("saledate").alias("oldest_saledate"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS lines, count(saledate) AS dated_lines,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - saledate > 2) AS late_lines,
  CAST(max(CAST(loaded_at AS DATE) - saledate) AS INTEGER) AS max_lag_days, min(saledate) AS oldest_saledate
FROM txn_lines GROUP BY 1
"""
