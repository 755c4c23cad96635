"""Name expressions: suffix stripping, token-sorted match keys, chart labels.

The similarity score of two names is built from two Spark-side keys per name
(:func:`name_key` of the name and of its :func:`strip_suffix` form) and the
longest common subsequence of the keys, computed by :func:`lcs_length` in an
Arrow-batched pandas function (:mod:`waiverwire.operators.similarity`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational suffix words removed before matching (case-sensitive; II stays).
SUFFIX_WORDS = ("Jr", "Sr", "III", "IV", "V")

_WORD = r"[\p{L}\p{N}_]"
SUFFIX_PATTERN = rf"(?<!{_WORD})(?:{'|'.join(SUFFIX_WORDS)})(?!{_WORD})"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Trim leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def strip_suffix(name: Column) -> Column:
    """Remove whole-word Jr, Sr, III, IV and V anywhere in the name, then trim."""
    return trim_space(F.regexp_replace(name, SUFFIX_PATTERN, ""))


def name_key(name: Column) -> Column:
    """Lower-cased word tokens, sorted by code point and joined by one space."""
    spaced = F.regexp_replace(F.lower(name), rf"[^\p{{L}}\p{{N}}_]", " ")
    tokens = F.filter(F.split(spaced, " "), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def short_name(name: Column) -> Column:
    """'First Rest' as 'F. Rest'; one word unchanged; words split on white space."""
    words = F.filter(F.split(trim_space(name), r"(?U)\s+"), lambda t: t != "")
    first = F.element_at(words, 1)
    rest = F.array_join(F.slice(words, 2, F.size(words)), " ")
    return (F.when(F.size(words) >= 2, F.concat(F.substring(first, 1, 1), F.lit(". "), rest))
            .when(F.size(words) == 1, first)
            .otherwise(F.lit("")))


# ---------------------------------------------------------------- scoring helpers

def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings.

    Bit-parallel form (Hyyrö 2004): one bit per character of ``a``, one step
    per character of ``b``.
    """
    if not a or not b:
        return 0
    masks: dict = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str | None, b: str | None) -> int:
    """round(100 * 2 * LCS / (len a + len b)), halves to even; 0 for an empty key."""
    if not a or not b:
        return 0
    num = 200 * lcs_length(a, b)
    den = len(a) + len(b)
    q, r = divmod(num, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        q += 1
    return q
