"""Declared schemas of the six delivered tables.

Tables are always read with these schemas, never with an inferred one, so a
delivery with a drifted column type fails at read time instead of silently
changing results downstream.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

TXN_LINES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("register", T.LongType()),
        T.StructField("trannum", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("saledate", T.DateType()),
        T.StructField("sku", T.LongType()),
        T.StructField("stype", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("orgprice", MONEY),
        T.StructField("sprice", MONEY),
        T.StructField("amt", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SKU_INFO = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("dept", T.LongType()),
        T.StructField("style", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("vendor", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("packsize", T.LongType()),
    ]
)

SKU_STOCK = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("cost", MONEY),
        T.StructField("retail", MONEY),
    ]
)

STORE_INFO = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

STORE_MSA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("msa_code", T.LongType()),
        T.StructField("msa_pop", T.LongType()),
        T.StructField("msa_income", T.LongType()),
    ]
)

DEPT_INFO = T.StructType(
    [
        T.StructField("dept", T.LongType()),
        T.StructField("deptdesc", T.StringType()),
    ]
)

SCHEMAS = {
    "txn_lines": TXN_LINES,
    "sku_info": SKU_INFO,
    "sku_stock": SKU_STOCK,
    "store_info": STORE_INFO,
    "store_msa": STORE_MSA,
    "dept_info": DEPT_INFO,
}
