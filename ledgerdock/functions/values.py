"""Parse raw source strings into typed values, and format typed values as strings.

These helpers return SQL strings. Each record needs dozens of expressions, and building each as a PySpark
Column would take many JVM calls.
"""

from pyspark.sql.types import DataType

from ledgerdock.schemas import DATE, MONEY, TEXT, TIME

# Strings that spreadsheets and DataFrame libraries use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept exponents, time zones and partial dates, so validate against these patterns first.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    MONEY: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def is_missing_sql(col_name: str) -> str:
    """Check whether a string column is null or exactly matches a null marker. Never evaluates to null."""
    return f"coalesce({col_name}, '') IN ({_NULL_MARKERS_SQL})"


def try_cast_sql(col_name: str, data_type: DataType) -> str:
    """Cast a string column to ``data_type``; null if the value is missing or malformed."""
    if data_type == TEXT:
        return f"CASE WHEN {col_name} NOT IN ({_NULL_MARKERS_SQL}) THEN {col_name} END"
    return rf"CASE WHEN {col_name} RLIKE r'^ *{_TYPE_PATTERNS[data_type]} *\z' THEN {cast_sql(col_name, data_type)} END"


def cast_sql(col_name: str, data_type: DataType) -> str:
    """Cast a string column to a date, timestamp or amount, assuming its values are valid or missing.

    Amounts are cast directly to decimal, so cents round half away from zero without floating-point error.
    """
    return f"try_cast({col_name} AS {data_type.simpleString()})"


def to_text_sql(col_name: str, data_type: DataType) -> str:
    """Format a typed column as in the source files: whole seconds for timestamps, two decimals for amounts.

    Avoids ``date_format``, which uses the session time zone and shifts values around daylight-saving transitions.
    """
    return (
        f"substring_index(string({col_name}), '.', 1)"
        if data_type == TIME
        else f"string({col_name})"
    )
