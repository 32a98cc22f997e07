"""Comparison keys for display names.

Names compare by the Unicode root collation, ignoring letter case and
trailing spaces while accents, leading and inner spaces still count. Spark's
built-in ``UNICODE_CI_RTRIM`` collation does exactly this, so sorting,
grouping and uniqueness on names stay inside the JVM. Result columns always
carry the original, uncollated strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_RTRIM"


def name_key(name: Column | str, collation: str = NAME_COLLATION) -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return F.collate(col, collation)
