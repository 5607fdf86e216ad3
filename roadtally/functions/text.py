"""Expressions for holiday and weather labels."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of white space is tried from its start only, so that a long one is read once.
_PADDED_PIPE_PATTERN = rf"(?:(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++)?\|[{WHITE_SPACE}]*+"

NO_HOLIDAY = "None"
UNKNOWN_WEATHER = "Unknown"

# Words that stand for "nothing reported", in any case.
_HOLIDAY_PLACEHOLDERS = ("", "nan", "nat", "none", "null")
_WEATHER_PLACEHOLDERS = ("", "nan", "null")


def _case_variants(words: tuple[str, ...]) -> tuple[str, ...]:
    """Every mix of upper and lower case. One set lookup is cheaper than lowering or matching each label."""
    return tuple(
        "".join(letters)
        for word in words
        for letters in product(*zip(word, word.upper(), strict=True))
    )


def strip(text: Column) -> Column:
    """Remove surrounding Unicode white space; ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def _null_if_placeholder(column: str, placeholders: tuple[str, ...]) -> Column:
    return F.expr(f"CASE WHEN {column} NOT IN {placeholders} THEN {column} END")


def holiday_label(column: str) -> Column:
    """The holiday name in a stripped column, or null for a placeholder."""
    return _null_if_placeholder(column, _case_variants(_HOLIDAY_PLACEHOLDERS))


def weather_label(column: str) -> Column:
    """The weather label in a stripped column, or null for a placeholder."""
    return _null_if_placeholder(
        column, (UNKNOWN_WEATHER, *_case_variants(_WEATHER_PLACEHOLDERS))
    )


def holiday_or_none(name: Column) -> Column:
    return F.coalesce(name, F.lit(NO_HOLIDAY))


def join_conditions(labels: Column) -> Column:
    """Write a set of weather labels as sorted ``A|B`` text."""
    return F.when(
        F.size(labels) > 0, F.array_join(F.sort_array(labels), "|")
    ).otherwise(UNKNOWN_WEATHER)


def split_conditions(text: Column) -> Column:
    """The stripped pieces of ``A|B`` text, empty and repeated ones included."""
    return F.transform(F.split(text, r"\|"), strip)


def wrap_conditions(text: Column) -> Column:
    """The same pieces as ``|A|B|``, which generated code can search without building an array."""
    return F.regexp_replace(
        F.concat(F.lit("|"), text, F.lit("|")), _PADDED_PIPE_PATTERN, "|"
    )


def matching_names(conditions: dict[str, Column]) -> Column:
    """An array of the names whose condition holds, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(holds, name).otherwise("") for name, holds in conditions.items())
        ),
        "",
    )
