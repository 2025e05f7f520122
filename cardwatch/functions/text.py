"""Normalisation of free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_country(c: Column | str) -> Column:
    """Country code compared without case or surrounding spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def norm_merchant(c: Column | str) -> Column:
    """Merchant key: surrounding white space trimmed, letters lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
