"""Normalisation of free text into match keys (e-mails, phones, web domains, names)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode white space (Java regex with UNICODE_CHARACTER_CLASS), including
# no-break and ideographic spaces.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
_INNER_SPACE = r"(?U)[\s\p{Z}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (Spark's ``trim`` only removes ASCII blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def null_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def email_key(c: str | Column) -> Column:
    """Trimmed, lower-cased address; NULL when NULL or empty."""
    return null_if_empty(F.lower(strip_space(c)))


def email_domain(c: str | Column) -> Column:
    """Text after the last '@' of the normalised address; NULL without an '@'."""
    key = email_key(c)
    return F.when(key.contains("@"), F.substring_index(key, "@", -1))


def phone_key(c: str | Column, min_digits: int = 7) -> Column:
    """The digits of a phone number, only when there are at least ``min_digits``."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def website_domain(c: str | Column) -> Column:
    """Domain of a website: lower-cased, scheme, 'www.' and any path removed."""
    s = F.lower(strip_space(c))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_replace(s, r"^www\.", "")
    s = F.regexp_replace(s, r"/.*$", "")
    return null_if_empty(s)


@pandas_udf(StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def nfkc(c: str | Column) -> Column:
    """Unicode compatibility normalisation (NFKC), vectorised over Arrow batches."""
    return _nfkc(_col(c))


def normalized_name(c: str | Column) -> Column:
    """NFKC form, lower-cased, trimmed, inner runs of white space collapsed to one space."""
    s = F.lower(nfkc(c))
    s = strip_space(s)
    return F.regexp_replace(s, _INNER_SPACE, " ")
