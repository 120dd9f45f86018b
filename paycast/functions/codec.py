"""JSON codecs for keyed log records.

Decoding is permissive, as Spark's JSON reader is: single quotes and text after
the closing brace are accepted, a field of the wrong type is null on its own,
and malformed text, non-objects or null values give every field null.  Keys
match by exact name.  A number in a text field keeps its spelling, such as 1.50.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What tells a log's records apart.
LOG_PLACE = ("partition", "offset")


def as_text(c: Column | str) -> Column:
    """Binary (or string) log payload as UTF-8 text; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


# A text field's value as the JSON text spells it.  The reader turns numbers into its own
# spelling, so only for such values what the text gives the field is sought there: the value itself
# in quotes, or the last number of equal size.  \x27 is a single quote.
_AS_SPELLED = r"""
    if({value} rlike r'^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z',
       transform(array(regexp_extract_all({text}, r'{flags}(?<!\\)(["\x27])\Q{name}\E\1\s*:\s*(["\x27]?-?[0-9][0-9.eE+-]*["\x27]?)', 2)), given ->
           if(exists(given, g -> length(g) = length({value}) + 2 and substring(g, 2, length(g) - 2) = {value}), {value},
              coalesce(try_element_at(filter(given, g -> try_cast(g as double) = try_cast({value} as double)), -1), {value})))[0],
       {value})"""
_PERMISSIVE = "map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'true')"


def decode_json(column: str, schema: T.StructType) -> Column:
    """A struct of ``schema`` decoded from the column's JSON text, binary or not (permissive).

    It is one SQL expression, with the text parsed once and not for every field.
    """
    text = f"cast(`{column}` as string)"
    found = {f.name: f"found.`{f.name}`" for f in schema}
    found |= {f.name: _AS_SPELLED.format(value=found[f.name], name=f.name, text=text, flags="")
              for f in schema if isinstance(f.dataType, T.StringType)}
    fields = ", ".join(f"{value} as `{name}`" for name, value in found.items())
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return F.expr(f"transform(array(from_json({text}, '{kinds}', {_PERMISSIVE})), "
                  f"found -> struct({fields}))[0]")


def decode_json_loosely(column: str, schema: T.StructType) -> Column:
    """Like :func:`decode_json`, but an array of exactly one object counts as that object, and names match in any case.

    Of several fields with one name the first that isn't null counts.  The schema holds text and doubles.
    """
    text = f"cast(`{column}` as string)"
    one = (f"coalesce(from_json({text}, 'map<string,string>', {_PERMISSIVE}), "
           f"get(get(filter(array(from_json({text}, 'array<map<string,string>>', {_PERMISSIVE})), many -> size(many) = 1), 0), 0))")

    def field(f: T.StructField) -> str:
        named = f"filter(entries, e -> lower(e.key) = '{f.name.lower()}' and e.value is not null)"
        if isinstance(f.dataType, T.StringType):
            value = _AS_SPELLED.format(value="e.value", name=f.name, text=text, flags="(?i)")
        else:
            # The map holds text only, so the quotes of a quoted value are put back before it is read as a number.
            quote = rf"""if(regexp_like({text}, concat(r'(?<!\\)(["\x27])', e.key, r'\1\s*:\s*["\x27]')), '"', '')"""
            value = f"""from_json(concat('{{"v":', {quote}, e.value, {quote}, '}}'), 'v double', {_PERMISSIVE}).v"""
        return f"get(filter(transform({named}, e -> {value}), v -> v is not null), 0) as `{f.name}`"

    return F.expr(f"transform(array(map_entries({one})), entries -> struct({', '.join(map(field, schema))}))[0]")


def json_body(*fields: str) -> Column:
    """The named columns as one JSON object in the given order, nulls written out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def log_records(rows: DataFrame, fields: list[str], topic: str, key: str | None = None) -> DataFrame:
    """One log record for each row: the value is the JSON body of ``fields``, the key the column ``key`` or null.

    Rows that name their own place in a log (``partition``, ``offset``) keep it.
    """
    place = [c for c in LOG_PLACE if c in rows.columns and c not in fields]
    return rows.select(
        *place,
        (F.col(key).cast("string") if key else F.lit(None)).cast("binary").alias("key"),
        json_body(*fields).cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
