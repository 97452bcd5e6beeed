"""Text expressions: stripping, list splitting, skill tokens, title case, flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

# Stop words removed from free-text skill descriptions before punctuation is deleted.
SKILL_STOP_WORDS = (
    "a", "an", "and", "as", "at", "benefits", "by", "color", "dental", "eeo", "for",
    "in", "medical", "of", "on", "or", "policies", "policy", "religion", "the", "to",
    "vision", "with",
)

# Values of remote_allowed that mean "remote" (compared lower-cased, untrimmed).
REMOTE_TRUE_VALUES = ("true", "1", "yes", "y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, like Python's ``str.strip``."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def split_list(c: Column | str) -> Column:
    """Delimited list to tokens: lower-case, split at ``,`` ``;`` ``/``, trim
    spaces, drop empty pieces.  Repeats and phrases stay; NULL gives NULL."""
    pieces = F.split(F.lower(_col(c)), "[,;/]", -1)
    return F.filter(F.transform(pieces, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def tokenize_skills(c: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Free text to skill words.

    Lower-case, split at ``,`` ``;`` ``/`` and white space, drop empty pieces and
    stop words, then delete characters outside ``a-z 0-9 + # . -`` and keep
    words of two or more characters.  Order and repeats stay; NULL gives an
    empty list.
    """
    words = F.filter(F.split(F.lower(_col(c)), rf"(?U)[,;/]|{_WS}", -1), lambda x: x != F.lit(""))
    stop = list(stop_words)
    if stop:
        stop_arr = F.array(*[F.lit(w) for w in stop])
        words = F.filter(words, lambda x: ~F.array_contains(stop_arr, x))
    cleaned = F.transform(words, lambda x: F.regexp_replace(x, r"[^a-z0-9+#.\-]", ""))
    return F.coalesce(F.filter(cleaned, lambda x: F.length(x) >= 2), F.array().cast("array<string>"))


def title_case(c: Column | str) -> Column:
    """Python-style title case: upper-case every letter that starts the text
    or follows a non-letter, lower-case the rest (``ui/ux`` gives ``Ui/Ux``)."""
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(_col(c).isNotNull(), F.array_join(capped, ""))


def remote_flag(c: Column | str, true_values: Iterable[str] = REMOTE_TRUE_VALUES) -> Column:
    """True if the lower-cased, untrimmed text is one of ``true_values`` or
    contains ``remote``; NULL is false (so ``not remote`` counts, ``1.0`` does not)."""
    low = F.lower(_col(c))
    return F.coalesce(low.isin(list(true_values)) | low.contains("remote"), F.lit(False))


def strict_remote_flag(c: Column | str, true_values: Iterable[str] = REMOTE_TRUE_VALUES) -> Column:
    """Exact-value remote test without the substring rule; NULL is false."""
    return F.coalesce(F.lower(_col(c)).isin(list(true_values)), F.lit(False))
