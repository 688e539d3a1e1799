"""Text cleaning expressions shared by every feed.

All helpers return Catalyst expressions (no Python UDFs), so they stay
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# SKU values that carry no SKU: tested on the raw text, before trimming.
SKU_PLACEHOLDERS = ["", "-", "--", "Unknown SKU", "nan"]

UNKNOWN_SKU = "Unknown SKU"
UNKNOWN_OWNER = "Unknown"
NULL_ORDER_KEY = "nan"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim Unicode white space (Spark's trim() only strips the space character).

    ``btrim`` with an explicit character set is a plain scan of both ends,
    much cheaper than a regular expression on every value.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def order_key(c: str | Column) -> Column:
    """Cleaned order number: trimmed, case kept, null becomes 'nan'.

    Null order numbers form one pseudo-order so that no money is lost.
    """
    return F.coalesce(utrim(c), F.lit(NULL_ORDER_KEY))


def is_usable_sku(c: str | Column) -> Column:
    """A SKU is usable when present and not a placeholder (raw text test)."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(SKU_PLACEHOLDERS)


def usable_sku(c: str | Column) -> Column:
    """The trimmed SKU when usable, else null."""
    c = col_of(c)
    return F.when(is_usable_sku(c), utrim(c))


def sku_or_unknown(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(UNKNOWN_SKU))


def short_title(c: str | Column) -> Column:
    """First 20 characters plus '...', even for short titles; 'N/A' for null."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(F.substring(c, 1, 20), F.lit("...")))


def split_keywords(text: str | None) -> list[str]:
    """Comma separated keyword list: trimmed, lower-cased, blanks dropped."""
    if not text:
        return []
    return [k.strip().lower() for k in text.split(",") if k.strip()]
