"""Retail sales analytics on Spark DataFrames.

The library reads a department-store chain's transaction lines and its
catalogue, stock, store and market tables, and answers the chain's usual
questions: monthly trading activity per store, clean trading months,
average daily revenue, month-to-month comparisons, demographic bands,
price dispersion, catalogue gaps, seasonal peaks, basket analysis and
streaming roll-ups.

Every analysis is a lazy function that returns a ``DataFrame``; nothing is
collected to the Spark driver.  Analyses take ``(spark, source, **params)``
where ``source`` is a directory holding one Parquet table per name, or a
:class:`tillroll.sources.Tables` built from DataFrames.
"""

from tillroll.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
