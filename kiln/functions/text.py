"""Text splitting with the semantics of line-oriented batch jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line ends of text files: CRLF, CR or LF.
LINE_END_PATTERN = r"\r\n|\r|\n"

# A search term: one Han character, or a maximal run of other letters and digits.
TERM_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_META = set(".$|()[{^?*+\\")


def split_keep_inner(text, sep: str) -> Column:
    """Split on a literal one-character separator the way Java's ``String.split`` does.

    Leading and inner empty tokens are kept and trailing empty tokens dropped; the empty string gives one
    empty token and a string made only of separators gives none.  The text is split once; trailing empty
    tokens are cut with array functions.
    """
    text = _col(text)
    pattern = sep if (len(sep) == 1 and sep not in _REGEX_META) else "\\Q" + sep + "\\E"
    parts = F.split(text, pattern, -1)
    # 1-based position, counted from the end, of the last non-empty token (0 when every token is empty).
    last_filled = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(last_filled == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, F.size(parts) - last_filled + 1))
    )


def split_lines(text) -> Column:
    """Lines of a text: ends at CRLF, CR or LF; no extra empty line after a final line end; none for ''."""
    parts = F.split(_col(text), LINE_END_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def code_points(text) -> Column:
    """The characters (Unicode code points) of a text as an array of one-character strings."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def search_terms(text) -> Column:
    """Lower-cased search terms: each Han character alone, other letter/digit runs whole."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)


def strict_long(text) -> Column:
    """A plain signed decimal (optional minus, ASCII digits) that fits in 64 bits, else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def wildcard_to_like(pattern: str) -> str:
    """Turn a ``*``/``?`` wildcard into a SQL LIKE pattern, escaping LIKE's own metacharacters."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
