"""Text expressions: description cleanup and XML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xmpforge.functions.sqltext import ident


def clean_description_sql(description: str) -> str:
    """Exactly '' becomes null; blanks, padding and line breaks are kept."""
    return f"nullif({description}, '')"


def xml_text_sql(value: str) -> str:
    """Escape text for XML element content.

    '&', '<' and '>' become entities, and a carriage return becomes a character
    reference so a parser does not fold it into a line feed.
    """
    return (f"replace(replace(replace(replace({value}, '&', '&amp;'), '<', '&lt;'), "
            f"'>', '&gt;'), '\\r', '&#xD;')")


def xml_attr_sql(value: str) -> str:
    """Escape text for a single-quoted XML attribute value."""
    return (f"replace(replace(replace({xml_text_sql(value)}, '\\'', '&apos;'), "
            f"'\\t', '&#x9;'), '\\n', '&#xA;')")


def xml_characters(text: Column) -> Column:
    """The text without control characters and others that XML 1.0 forbids."""
    return F.regexp_replace(text, r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]", "")


def clean_description(description: str) -> Column:
    return F.expr(clean_description_sql(ident(description)))


# Regular-expression class, for the reference SQL, of the characters Python's
# str.strip() removes: tab, line feed, vertical tab, form feed, carriage
# return, the file/group/record/unit separators, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
STRIP_CHARS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
