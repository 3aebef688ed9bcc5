"""Ready-made analyses of the chain's tables.

Each analysis takes ``(spark, source, **params)`` and returns a lazy
``DataFrame``.  ``source`` is a directory of Parquet tables or a
:class:`tillroll.sources.Tables`.  Defaults are the chain's usual
constants: 20 purchase days for a clean month, August 2005 left out.
Beside each analysis sits a DuckDB statement of the same result, used by
the test-suite as an independent check.
"""
