"""Expressions that parse price-file fields and convert between tickers and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvecast.functions.values import ColumnOrName, as_column

PRICE_FILE_SUFFIX = ".csv"

# Stricter than Spark's casts, which also accept "nan", "1d", "0x1p3", "2024-1-5" and surrounding tabs.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_ISO_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with optional sign, decimal point, exponent and space padding as a double; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with optional space padding; null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def extract_file_stem(file_name: ColumnOrName, suffix: str) -> Column:
    """Strip ``suffix`` from a file name, or return null if the name does not end with it."""
    name = as_column(file_name)
    return F.when(name.endswith(suffix), F.left(name, F.length(name) - len(suffix)))


def file_name_to_ticker(file_name: ColumnOrName) -> Column:
    """Extract the ticker from a price file name, e.g. ``AB.C`` from ``AB.C.csv``; null for other files."""
    return extract_file_stem(file_name, PRICE_FILE_SUFFIX)


def ticker_to_file_name(ticker: ColumnOrName) -> Column:
    """Return a ticker's price file name, which is also its document type in the search index."""
    return F.concat(ticker, F.lit(PRICE_FILE_SUFFIX))


def format_csv_line(*fields: ColumnOrName) -> Column:
    """Format dates and numbers as a CSV line, with nulls as empty fields. Doubles round-trip exactly."""
    return F.array_join(
        F.array(*[as_column(field).cast("string") for field in fields]), ",", ""
    )
