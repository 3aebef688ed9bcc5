"""Normalising the transaction type code and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "P"
RETURN = "R"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trim surrounding blanks and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def sale_type(c: str | Column = "stype") -> Column:
    """The type code as delivered, trimmed and upper-cased (``P``, ``R`` or other)."""
    return norm_text(c)


def is_purchase(c: str | Column = "stype") -> Column:
    """True for purchase lines, whatever the case or surrounding blanks; NULL codes are neither."""
    return sale_type(c) == PURCHASE


def is_return(c: str | Column = "stype") -> Column:
    """True for return lines, whatever the case or surrounding blanks."""
    return sale_type(c) == RETURN
