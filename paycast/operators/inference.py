"""Types of text columns, inferred from all their values.

A column has the first type of ``TYPES`` that every filled value fits, and is text otherwise;
null and empty text say nothing about it.  One word among a million numbers makes a
column text, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycast.functions.columns import lenient_double

TEXT = "text"
# An ISO date, alone or with a time and perhaps a zone.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"

# Each type with the value of a text in it, null where it doesn't fit.
TYPES = {
    "integer": lambda c: F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint")),
    "double": lenient_double,
    "timestamp": lambda c: F.when(c.rlike(ISO_TIME), c.try_cast("timestamp")),
    "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true"),
}


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def inferred_types(table: DataFrame) -> dict[str, str]:
    """The type of each text column, from one pass; the driver gets one number for each column."""
    def fits(name: str) -> Column:
        c = F.col(f"`{name}`")
        bits = [F.when(parse(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, parse in enumerate(TYPES.values())]
        return F.bit_and(F.when(_filled(c), sum(bits[1:], bits[0])))

    if not table.columns:
        return {}
    found = table.agg(*(fits(name).alias(str(i)) for i, name in enumerate(table.columns))).first()
    return {name: next((kind for i, kind in enumerate(TYPES) if (bits or 0) >> i & 1), TEXT)
            for name, bits in zip(table.columns, found, strict=True)}


def with_inferred_types(table: DataFrame) -> DataFrame:
    """The table of text columns with each of them in its inferred type; empty text becomes null in all but text columns."""
    kinds = inferred_types(table)
    return table.select(*((TYPES[kind](F.col(f"`{name}`")) if kind in TYPES else F.col(f"`{name}`")).alias(name)
                          for name, kind in kinds.items()))


def column_layout(table: DataFrame) -> DataFrame:
    """Per column of a typed table: column_name, position from 1, how many values are ``filled``, and column_type."""
    names = {"bigint": "integer", "string": TEXT}
    counts = [F.count_if(_filled(F.col(f"`{name}`").cast("string"))).alias(f"filled_{i}") for i, name in enumerate(table.columns)]
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"filled_{i}").alias("filled"),
                     F.lit(names.get(kind, kind)).alias("column_type")) for i, (name, kind) in enumerate(table.dtypes)]
    return table.agg(*counts).select(F.inline(F.array(*rows)))
