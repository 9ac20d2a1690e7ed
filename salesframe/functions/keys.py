"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key, as in the common
# warehouse convention for generated keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Separator placed between the fields of a composite key.
KEY_SEPARATOR = "-"


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 (32 lower-case hex characters) of the fields cast to text, joined by '-'.

    A NULL field is replaced by ``NULL_KEY_PART``. For a single non-NULL field
    the key is simply ``md5(field)``. The separator is not escaped, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` share a key.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
