"""Strict parsing of individual JSON lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(line: Column, keys: Iterable[str]) -> Column:
    """Parse ``keys`` into a struct of strings; null unless the line is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the line
    is wrapped in an array whose second element is a sentinel holding the line's hash. The sentinel
    is only parsed as the second element if the line contains one complete value and nothing else.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), line, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    fields = ", ".join(f"`{key}` string" for key in [*keys, "_seal"])
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{fields}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_first_item(document: Column) -> Column:
        items = document["items"]
        is_valid = document["corrupt"].isNull() & (F.get(items, 1)["_seal"] == sentinel)
        return F.when(is_valid, F.get(items, 0).dropFields("_seal"))

    # Passing the document through a lambda parses it once instead of once per reference.
    return F.get(F.transform(F.array(parsed), extract_first_item), 0)
