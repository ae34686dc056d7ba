"""Helpers for SQL quoting, CSV parsing and text normalization."""

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Like Spark's CSV reader, treat a line containing only spaces and control characters as blank.
_NON_BLANK_CHAR = r"[^\x00-\x20]"
_FIRST_LINE = r"\A\x{FEFF}?+(?:[\x00-\x20]*[\r\n])?+([^\r\n]*)"
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf"\G({_QUOTED}|[^,]*+),"

# Russian-to-Latin transliteration, following how retailers spell brands in product names.
_CYRILLIC_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "y",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "h",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "sch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "yu",
    "я": "ya",
}


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: object) -> str:
    """Render a value as a SQL literal, for clauses that do not support bind parameters."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    # Escape the brace to prevent Spark's variable substitution on "${...}".
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def map_literal(mapping: Mapping[str, object], value_type: str) -> Column:
    """Convert a dictionary to a constant map column."""
    return F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string, {value_type}>")


def not_blank(line: Column | str) -> Column:
    """Check whether a line contains anything other than spaces and control characters."""
    return F.regexp_like(line, F.lit(_NON_BLANK_CHAR))


def first_line(content: str) -> Column:
    """Return the first non-blank line of a file's content, or null if there is none."""
    line = F.regexp_extract(content, _FIRST_LINE, 1)
    return F.when(not_blank(line), line)


def data_lines(content: str) -> Column:
    """Return the non-blank lines of a file's content, excluding the header line."""
    return F.filter(
        F.split(F.regexp_replace(content, _FIRST_LINE, ""), r"[\r\n]+"), not_blank
    )


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into any number of unquoted, untrimmed fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.like('"%"'), unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD)), unquote
    )


def csv_field_count(line: str) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    without_quoted_values = F.regexp_replace(line, rf"(?<![^,]){_QUOTED}(?![^,])", "")
    return F.array_size(F.split(without_quoted_values, ","))


def csv_headers(line: Column | str) -> Column:
    """Parse column names from a header line. Empty names become ``_c<position>``, as in Spark's CSV reader."""
    return F.transform(
        csv_fields(line),
        lambda name, position: F.coalesce(name, F.concat(F.lit("_c"), position)),
    )


def normalize_header(header: Column | str) -> Column:
    """Trim and lowercase a header."""
    return F.lower(F.trim(header))


def normalize_spelling(text: str) -> Column:
    """Normalize Unicode form, case, ё/е and spacing so that spelling variants compare equal."""

    # Spark has no built-in NFC normalization, so apply this UDF to distinct values only.
    @F.pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return F.trim(
        F.regexp_replace(F.translate(to_lowercase_nfc(text), "ё", "е"), " +", " ")
    )


def romanize(text: Column) -> Column:
    """Transliterate Russian letters to Latin. Expects lowercase input."""
    single_char_map = {
        letter: latin for letter, latin in _CYRILLIC_TO_LATIN.items() if len(latin) == 1
    }
    for letter, latin in _CYRILLIC_TO_LATIN.items():
        if letter not in single_char_map:
            text = F.replace(text, F.lit(letter), F.lit(latin))
    return F.translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )


def tokenize_product_name(name: str) -> Column:
    """Split a product name into distinct word and number tokens, normalizing case, accents and script.

    The gram suffix after a weight is dropped because it is uninformative and looks like an abbreviation.
    """
    normalized = F.regexp_replace(
        romanize(F.regexp_replace(F.lower(name), r"\p{M}", "")), r"(?<=\d) ?gr?\b", " "
    )
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(r"(\p{L}+|\d+)")))
