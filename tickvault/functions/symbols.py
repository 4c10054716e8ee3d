"""Symbol spelling rules.

The provider spells share classes with a dash (``BRK-B``) where listing pages
use a dot (``BRK.B``).  These helpers are plain column expressions so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a symbol or ledger line: the characters
# Python's str.strip() removes (ASCII controls 9-13 and 28-31, space, NEL, NBSP,
# and the Unicode space, line and paragraph separators).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_symbol(c: Column) -> Column:
    """Provider form: every '.' becomes '-'; nothing else changes."""
    return F.translate(c, ".", "-")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, CR, NBSP).

    ``trim`` only removes spaces; ``btrim`` with the full set removes them all
    without a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_symbol(c: Column) -> Column:
    """Archive form: stripped of white space, dots as dashes, case kept."""
    return normalize_symbol(strip_space(c))


def canonical_symbol(c: Column) -> Column:
    """Spelling-insensitive form: stripped, upper case, dots as dashes."""
    return normalize_symbol(F.upper(strip_space(c)))


def split_tickers(c: Column) -> Column:
    """Split a space-joined request into its tickers, dropping empty pieces."""
    return F.filter(F.split(c, " "), lambda t: t != F.lit(""))
