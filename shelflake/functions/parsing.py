"""Parsers for numbers, dates and pack weights. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
_DOTTED_DATE = r"\A(\d{2})\.(\d{2})\.(\d{4})\z"
_PACK_WEIGHT = r"\A(?:(\d+)x)?(\d+(?:[.,]\d+)?) ?(?:г|гр|кг)?\z"
_MAX_PACK_GRAMS = 1_000_000


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # A plain cast would also accept "NaN", "1d" or "2025-9", and incurs exception overhead for each invalid value.
    return F.when(text.rlike(pattern), text).try_cast(data_type)


def parse_number(text: str, lenient: bool = False) -> Column:
    """Parse a decimal number with optional sign and exponent. ``lenient`` also accepts ``1 200,5``."""
    normalized = (
        F.translate(text, ", \N{NO-BREAK SPACE}", ".") if lenient else F.col(text)
    )
    return _cast_if_matches(normalized, _NUMBER, "double")


def parse_date(text: str, lenient: bool = False) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. ``lenient`` also accepts ``dd.MM.yyyy``."""
    iso_date = (
        F.regexp_replace(text, _DOTTED_DATE, "$3-$2-$1") if lenient else F.col(text)
    )
    return _cast_if_matches(iso_date, _ISO_DATE, "date")


def parse_pack_grams(grammage: str) -> Column:
    """Parse a pack weight such as ``70``, ``70 г``, ``0,07 кг`` or ``2x35`` into grams."""
    count = F.nullif(F.regexp_extract(grammage, _PACK_WEIGHT, 1), F.lit("")).cast(
        "double"
    )
    weight = F.nullif(F.regexp_extract(grammage, _PACK_WEIGHT, 2), F.lit(""))
    grams_per_unit = F.when(F.endswith(grammage, F.lit("кг")), 1000).otherwise(1)
    return (
        F.coalesce(count, F.lit(1.0))
        * F.replace(weight, F.lit(","), F.lit(".")).cast("double")
        * grams_per_unit
    )


def parse_rounded_grams(grammage: str) -> Column:
    """Return ``parse_pack_grams`` rounded half up, or null for weights above one tonne."""
    # Round to nine decimals first so floating-point error cannot make an exact half gram round down.
    weight = F.round(parse_pack_grams(grammage), 9)
    return F.when(weight <= _MAX_PACK_GRAMS, F.round(weight).cast("int"))


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    Spark inlines a projected expression into the filters and array lambdas that use it. Generators
    are not inlined, so the expression is wrapped in one.
    """
    return F.explode_outer(F.array(expr))
