"""Text clean-up of identifiers reported by transponders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Spark SQL string literal (escapes keep the SQL text printable).
_WS_LITERAL = "'" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE) + "'"


def trim_text_sql(x: str) -> str:
    """Strip leading and trailing Unicode whitespace; inner text and case stay."""
    return f"btrim({x}, {_WS_LITERAL})"


def clean_callsign_sql(trimmed: str) -> str:
    """The trimmed callsign, or NULL when nothing is left."""
    return f"nullif({trimmed}, '')"


def clean_callsign(trimmed: str) -> Column:
    return F.expr(clean_callsign_sql(trimmed))


def empty_to_null_sql(x: str) -> str:
    """'' becomes NULL; anything else is kept."""
    return f"nullif({x}, '')"
