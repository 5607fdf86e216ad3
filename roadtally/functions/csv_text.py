"""Expressions for parsing CSV lines whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.schemas import SOURCE_COLUMNS

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "None", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")

ACCEPTED = "accepted"

# Matches a comma, then either a quoted field with doubled inner quotes or anything up to the next comma.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes use a plain comma split."""
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


def validate_header(header: Column) -> dict[str, Column]:
    """Return a header's validation status, missing columns and extra columns. Null means the file has no header."""
    required = F.lit(sorted(SOURCE_COLUMNS))
    present = F.coalesce(header, F.array().cast("array<string>"))
    missing = F.array_except(required, present)
    return {
        "status": F.when(header.isNull(), "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise(ACCEPTED),
        "missing_columns": missing,
        "extra_columns": F.sort_array(F.array_except(present, required)),
    }
