"""Expressions for cleaning feed text.

Each rule is written once as a Spark SQL expression builder (``*_sql``, taking the SQL of
its input), so that wide projections over hundreds of columns can be declared in a single
``selectExpr`` call. The ``Column`` functions wrap the same SQL for use on one column. All
are built-in expressions: they stay inside whole-stage code generation, on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.layout import TRIM_CHARACTERS

# A measure is a number when it is a plain decimal with an optional sign: '-5', '.5', '12.0'.
# Exponents, comma decimals, units, spaces and NaN are malformed ('3e0', '1,5', '12 g', ' 3').
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quotes_sql(x: str) -> str:
    """Every double quote replaced with '_', so a stray quote can never merge fields."""
    return f"translate({x}, '\"', '_')"


def trim_sql(x: str) -> str:
    """Spaces and the punctuation set stripped from both ends; NULL stays NULL."""
    return f"btrim({x}, {sql_string(TRIM_CHARACTERS)})"


def fill_blank_sql(x: str, text: str) -> str:
    """An empty string replaced with ``text``; NULL stays NULL."""
    return f"CASE WHEN {x} = '' THEN {sql_string(text)} ELSE {x} END"


def is_number_sql(x: str) -> str:
    return f"({x} RLIKE {sql_string(NUMBER_PATTERN)})"


def number_sql(x: str) -> str:
    """Text to double; malformed text and NULL become NULL. The text is not trimmed."""
    return f"CASE WHEN {is_number_sql(x)} THEN try_cast({x} AS DOUBLE) END"


def integer_sql(x: str) -> str:
    """Text to a 64-bit integer; any other text and NULL become NULL."""
    return f"CASE WHEN {x} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({x} AS BIGINT) END"


def raw_items_sql(x: str) -> str:
    """The distinct raw items of a comma list (exact comparison, before trimming). NULL and
    '' give an empty array; ',,' and a trailing comma give an empty item."""
    return (f"array_distinct(CASE WHEN {x} IS NULL OR {x} = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split({x}, ',', -1) END)")


def items_sql(x: str, dedup_after_trim: bool = False) -> str:
    """Distinct raw items, each then trimmed; items equal after trimming stay separate
    unless ``dedup_after_trim`` also removes repeats left by the trim."""
    trimmed = f"transform({raw_items_sql(x)}, item -> {trim_sql('item')})"
    return f"array_distinct({trimmed})" if dedup_after_trim else trimmed


def _expr(builder, name: str) -> Column:
    return F.expr(builder(ident(name)))


def neutralize_quotes(name: str) -> Column:
    return _expr(quotes_sql, name)


def trim_punctuation(name: str) -> Column:
    return _expr(trim_sql, name)


def fill_blank(name: str, text: str) -> Column:
    return F.expr(fill_blank_sql(ident(name), text))


def is_number(name: str) -> Column:
    return _expr(is_number_sql, name)


def cast_measure(name: str) -> Column:
    return _expr(number_sql, name)


def distinct_items(name: str) -> Column:
    return _expr(raw_items_sql, name)


def clean_items(name: str) -> Column:
    return _expr(items_sql, name)


def normalize_name(name: str) -> str:
    """Curated column name of a raw header: '-' and '"' become '_', then lower case."""
    return name.replace("-", "_").replace('"', "_").lower()
