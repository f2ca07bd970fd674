"""Code maps that turn the feeds' short codes into the warehouse's labels.

All are plain ``CASE`` expressions (``F.when`` chains) so they stay inside whole-stage
codegen. Spark's ``trim`` removes spaces only; tabs and other white space stay, as the
warehouse rules require.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM marital status: trimmed, upper-cased code -> label; anything else is "N/A".
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender: trimmed, upper-cased code -> label; anything else is "N/A".
CRM_GENDER = {"F": "Female", "M": "Male"}
CRM_UNKNOWN = "N/A"

# CRM product line: trimmed, case-sensitive code -> label; anything else is "n/a".
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender: trimmed, upper-cased code -> label; anything else is "n/a".
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country: trimmed, case-sensitive code -> name; blank or NULL is "n/a",
# any other value passes through trimmed.
COUNTRY = {"DE": "Germany", "GERMANY": "Germany", "US": "United States", "UNITED STATES": "United States"}

ERP_UNKNOWN = "n/a"
KNOWN_GENDERS = ("Male", "Female")


def decode(code: Column, mapping: Mapping[str, str], default: Column | str | None) -> Column:
    """``CASE code WHEN k1 THEN v1 ... ELSE default END``; NULL codes get the default."""
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def marital_status(raw: Column) -> Column:
    return decode(F.upper(F.trim(raw)), MARITAL_STATUS, CRM_UNKNOWN)


def crm_gender(raw: Column) -> Column:
    return decode(F.upper(F.trim(raw)), CRM_GENDER, CRM_UNKNOWN)


def product_line(raw: Column) -> Column:
    return decode(F.trim(raw), PRODUCT_LINE, ERP_UNKNOWN)


def erp_gender(raw: Column) -> Column:
    return decode(F.upper(F.trim(raw)), ERP_GENDER, ERP_UNKNOWN)


def country(raw: Column) -> Column:
    trimmed = F.trim(raw)
    blank = trimmed.isNull() | (trimmed == "")
    return F.when(blank, ERP_UNKNOWN).otherwise(decode(trimmed, COUNTRY, trimmed))


def known_gender(label: Column) -> Column:
    """The label when it is a known gender, else NULL."""
    return F.when(label.isin(*KNOWN_GENDERS), label)
