"""Parse the site's ``Name (1995)`` format and normalise titles for matching across sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.parsing import column

# (?U) makes \s match any Unicode whitespace. The lookbehind avoids rescanning long runs of inner whitespace.
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
TRAILING_YEAR_PATTERN = r"(?U)\(([0-9]{4})\)\s*+\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def loose_title(text: Column | str) -> Column:
    """Extract the text before the last ``(``. Without one, drop the last character: ``Delta`` becomes ``Delt``."""
    end_pos = F.coalesce(_last_position(text, "("), F.length(text))
    return strip(F.left(text, end_pos - 1))


def loose_year(text: Column | str) -> Column:
    """Extract the integer between the last ``(`` and the last ``)``, without requiring four digits.

    Falls back to the start of the string if ``(`` is missing, and to its last character if ``)`` is missing.
    """
    open_pos = F.coalesce(_last_position(text, "("), F.lit(0))
    close_pos = F.coalesce(_last_position(text, ")"), F.length(text))
    year_text = F.substring(text, open_pos + 1, close_pos - open_pos - 1)
    return F.regexp_extract(year_text, r"\A[0-9]+\z", 0).try_cast("int")


def strict_title(text: Column | str) -> Column:
    """Remove a trailing four-digit year in parentheses, preserving any other suffix."""
    return strip(F.regexp_replace(text, TRAILING_YEAR_PATTERN, ""))


def strict_year(text: Column | str) -> Column:
    """Extract a trailing four-digit year in parentheses, or return null if there is none."""
    return F.regexp_extract(text, TRAILING_YEAR_PATTERN, 1).try_cast("int")


def title_match_key(text: Column | str) -> Column:
    """Build a lowercase join key without article or parentheses, so ``The Mill`` matches ``Mill, The (1995)``."""
    title = F.lower(F.substring_index(F.trim(text), " (", 1))
    return F.regexp_replace(
        F.regexp_replace(title, r"\A(?:the|a) ", ""), r", (?:the|a)\z", ""
    )


def _last_position(text: Column | str, character: str) -> Column:
    suffix = F.substring_index(text, character, -1)
    return F.when(column(text).contains(character), F.length(text) - F.length(suffix))
