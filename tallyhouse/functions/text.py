"""Whitespace trimming and id parsing for feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Upper bounds for consumers that use unsigned 16-bit client ids and 32-bit transaction ids.
NARROW_CLIENT_MAX = 65_535
NARROW_TX_MAX = 4_294_967_295


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in `trim` strips only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_key(text: Column) -> Column:
    """Parse an id (optional plus sign, then ASCII digits) as bigint. Return null on invalid input or overflow."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(r"^\+?[0-9]+\z"), trimmed.try_cast("bigint"))


def fits_narrow_ids(client: Column, tx: Column) -> Column:
    """Return whether the client and transaction ids are non-null and fit in 16 and 32 bits respectively."""
    return F.coalesce(
        (client <= NARROW_CLIENT_MAX) & (tx <= NARROW_TX_MAX), F.lit(False)
    )
