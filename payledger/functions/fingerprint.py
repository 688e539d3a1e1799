"""Content fingerprints used to recognise a line that was already stored.

The canonical form joins the content columns in column-name order.  Each
value is trimmed of Unicode white space and lower-cased; backslash and the
separator are escaped inside values and null is written as an escape
sequence no value can produce, so the encoding is injective: case and
padding never separate two lines, while null and the text 'nan' do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.functions.parsing import parse_amount, parse_date
from payledger.functions.text import utrim

SEPARATOR = "|"
NULL_MARKER = "\\N"

# Columns that locate a line rather than describe it.
POSITION_COLUMNS = ("upload_id", "line_no", "received_at")


def content_columns(columns: Iterable[str]) -> list[str]:
    """Content columns of a feed table, in column-name order."""
    return sorted(c for c in columns if c not in POSITION_COLUMNS and c not in ("fingerprint", "seq"))


def _escaped(c: str | Column) -> Column:
    v = F.lower(utrim(F.col(c).cast("string") if isinstance(c, str) else c))
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
    return F.coalesce(v, F.lit(NULL_MARKER))


def canonical_content(columns: Iterable[str]) -> Column:
    return F.concat_ws(SEPARATOR, *[_escaped(c) for c in content_columns(columns)])


def value_fingerprint(columns: Iterable[str], amounts: Iterable[str], dates: Iterable[str]) -> Column:
    """Fingerprint in which amounts and dates count by value, so ``1.5`` and ``1.50`` are equal.

    Where they don't parse they count as text, like the other columns; null equals only null.
    """
    parsed = {c: parse_amount(c) for c in amounts} | {c: parse_date(c) for c in dates}
    values = [F.coalesce(parsed[c].cast("string"), F.col(c)) if c in parsed else F.col(c) for c in sorted(columns)]
    return F.md5(F.concat_ws(SEPARATOR, *map(_escaped, values)))


def fingerprint(columns: Iterable[str]) -> Column:
    """32-character lower-case hex MD5 of the canonical content."""
    return F.md5(canonical_content(columns))
