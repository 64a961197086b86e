"""Visible text of stored HTML, as built-in Spark expressions.

The page reader only sees stored markup, so visible text is approximated:
script and style elements go first (a script may itself contain ``</p>``),
then every remaining tag, then the common entities are decoded. Line breaks
and no-break spaces in the text stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named entities that are decoded, with their characters.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "nbsp": "\u00a0",
    "auml": "ä",
    "ouml": "ö",
    "uuml": "ü",
    "szlig": "ß",
    "copy": "©",
    "ndash": "–",
}

# Where one opening mark has no end, no later one has: the rest of the page is then kept
# as group 1 at once, instead of being searched again from each further mark. Both cases are
# only tried where a "<" stands.
_SCRIPT = r"(?is)(?=<)(?:<script\b[^>]*+>.*?</script\s*+>|(<script\b.*+))"
_STYLE = r"(?is)(?=<)(?:<style\b[^>]*+>.*?</style\s*+>|(<style\b.*+))"
_TAG = r"(?s)(?=<)(?:<[^>]*+>|(<.*+))"
_DECIMAL = "^&#0*([0-9]+);"
_HEX = "^&#[xX]0*([0-9a-fA-F]+);"
_REPLACEMENT = 0xFFFD


def _character(code: Column) -> Column:
    """The character of a code point; U+FFFD for numbers that name none."""
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    known = F.when(valid, code).otherwise(F.lit(_REPLACEMENT))
    return F.decode(F.unhex(F.lpad(F.hex(known), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode the common named entities and all numeric references, each once."""

    def decode(piece: Column) -> Column:
        # At most 7 digits can name a character; longer numbers count as 0, which names none.
        decimal, hexadecimal = F.regexp_extract(piece, _DECIMAL, 1), F.regexp_extract(piece, _HEX, 1)
        after = F.substring(piece, F.locate(";", piece) + 1, F.length(piece))
        out = (F.when(decimal != "", F.concat(_character(
                    F.when(F.length(decimal) <= 7, decimal.cast("bigint")).otherwise(F.lit(0))), after))
                .when(hexadecimal != "", F.concat(_character(
                    F.when(F.length(hexadecimal) <= 6, F.conv(hexadecimal, 16, 10).cast("bigint")).otherwise(F.lit(0))),
                    after)))
        for name, char in NAMED_ENTITIES.items():
            out = out.when(piece.startswith(f"&{name};"), F.concat(F.lit(char), after))
        return out.otherwise(piece)

    # Only a decoded "&" could start another entity, so it comes last. Numbers may also name
    # it, so texts with numeric references are cut at each "&" and decoded piece by piece.
    named = text
    for name, char in sorted(NAMED_ENTITIES.items(), key=lambda e: e[0] == "amp"):
        named = F.replace(named, F.lit(f"&{name};"), F.lit(char))
    pieces = F.transform(F.split(text, "(?=&)"), decode)
    return (F.when(~text.contains("&"), text).when(~text.contains("&#"), named)
            .otherwise(F.array_join(pieces, "")))


def strip_markup(html: Column) -> Column:
    """HTML without script and style elements and without tags."""
    no_code = F.regexp_replace(F.regexp_replace(html, _SCRIPT, "$1"), _STYLE, "$1")
    return F.regexp_replace(no_code, _TAG, "$1")


def visible_text(html: Column) -> Column:
    """Body text of an HTML document without scripts, styles and tags, trimmed.

    As one expression the stripped markup is referenced several times by the
    entity decoding; over DataFrames use ``with_visible_text``, which strips
    in its own projection so the page is scanned once.
    """
    return F.coalesce(F.trim(decode_entities(strip_markup(html))), F.lit(""))


def with_visible_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the visible text of column ``html``, stripping markup once per page."""
    stripped = df.select("*", strip_markup(F.col(html)).alias("_stripped"))
    return stripped.select("*", F.coalesce(F.trim(decode_entities(F.col("_stripped"))), F.lit(""))
                           .alias(out)).drop("_stripped")
