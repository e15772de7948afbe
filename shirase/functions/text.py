"""Column expressions for Japanese notice text.

Everything here builds JVM-side Spark expressions (regex, translate, array
higher-order functions) so that text work stays inside Catalyst and needs no
Python worker.  Java regular expressions differ from Python's in what ``\\s``
and ``\\d`` match; the helpers below use ``(?U)`` so that full-width digits and
the ideographic space U+3000 count, as they do in the captured columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"

# Kanji as the column layout rules use it: CJK unified ideographs
# U+4E00..U+9FA5 plus the iteration mark 々, the closing mark 〆 and 〇.
KANJI = r"[\x{4e00}-\x{9fa5}々〆〇]"

# Full-width digits and Latin letters and their ASCII counterparts.
FULLWIDTH_ALNUM = (
    "０１２３４５６７８９"
    "ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ"
    "ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ"
)
ASCII_ALNUM = (
    "0123456789"
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    "abcdefghijklmnopqrstuvwxyz"
)
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode whitespace (U+3000 included) from both ends."""
    return F.regexp_replace(col_(c), rf"(?U)^{WS}+|{WS}+$", "")


def rstrip_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), rf"(?U){WS}+$", "")


def lstrip_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), rf"(?U)^{WS}+", "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse whitespace runs (U+3000, CR and LF included) to one space and trim."""
    return strip_ws(F.regexp_replace(col_(c), rf"(?U){WS}+", " "))


def remove_ws(c: Column | str) -> Column:
    """Delete every whitespace character."""
    return F.regexp_replace(col_(c), rf"(?U){WS}+", "")


def fold_width(c: Column | str) -> Column:
    """Fold full-width digits and Latin letters to ASCII; nothing else changes."""
    return F.translate(col_(c), FULLWIDTH_ALNUM, ASCII_ALNUM)


def fold_digits(c: Column | str) -> Column:
    return F.translate(col_(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def normalize_person_text(c: Column | str) -> Column:
    """Whitespace collapse then width folding, as applied to mourner and relatives."""
    return fold_width(collapse_ws(c))


def contains_any(c: Column | str, words) -> Column:
    """True when the text contains any of ``words`` (exact, case-sensitive).

    One regex alternation of literally quoted words: a single pass over the
    text and a small expression."""
    if not words:
        return F.lit(False)
    pattern = "|".join("\\Q" + w + "\\E" for w in words)
    return F.coalesce(col_(c).rlike(pattern), F.lit(False))


def html_escape(c: Column | str) -> Column:
    """Escape &, <, >, double and single quote for HTML text."""
    e = F.replace(col_(c), F.lit("&"), F.lit("&amp;"))
    e = F.replace(e, F.lit("<"), F.lit("&lt;"))
    e = F.replace(e, F.lit(">"), F.lit("&gt;"))
    e = F.replace(e, F.lit('"'), F.lit("&quot;"))
    return F.replace(e, F.lit("'"), F.lit("&#x27;"))


def form_encode(c: Column | str) -> Column:
    """URL form encoding: UTF-8 percent escapes, space as '+', letters,
    digits and ``_ . - ~`` kept.  Spark's ``url_encode`` follows Java's
    URLEncoder, which keeps ``*`` and escapes ``~``; both are patched here."""
    e = F.url_encode(col_(c))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def nonblank(c: Column | str) -> Column:
    return F.coalesce(strip_ws(c) != F.lit(""), F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    return F.when(col_(c) == F.lit(""), F.lit(None)).otherwise(col_(c))


_BUILT: dict = {}


def built_once(key, build):
    """Return the column expression for ``key``, building it on first use.

    Large expression trees (segmentation, field extraction, report cells) are
    deterministic functions of their parameters; building each once per
    process saves thousands of round trips to the JVM on later queries.  The
    key includes the Py4J gateway so a new JVM never sees stale objects.
    """
    from pyspark import SparkContext

    full_key = (id(SparkContext._gateway), key)
    got = _BUILT.get(full_key)
    if got is None:
        got = _BUILT[full_key] = build()
    return got
