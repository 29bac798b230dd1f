"""Parse numbers from manually entered text and safely cast them to int."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional surrounding spaces. A cast alone would also accept Java's type
# suffixes and special values, parsing the branch routes "5D" and "7F" as routes 5 and 7.
NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_numeric(text: Column) -> Column:
    """Check for a decimal number such as ``51``, `` 51 ``, ``5.7`` or ``1e3``; never null."""
    return text.isNotNull() & text.rlike(NUMERIC_PATTERN)


def narrow(number: Column) -> Column:
    """Cast to int, truncating toward zero; overflow returns null instead of wrapping around."""
    return number.try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse a string as a double; null if it is not numeric."""
    return F.when(is_numeric(text), text.try_cast("double"))
