"""Scalar column expressions shared by batch and streaming code.

All functions return :class:`~pyspark.sql.Column` objects built from Spark
built-ins, so they stay inside whole-stage code generation and behave the same
whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal grammar of the training data: optional minus, ASCII digits,
# optionally a dot and more digits, nothing else.  \z (not $) so that a
# trailing newline does not match.
STRICT_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Floating-point literal grammar of the event publisher: optional sign, digits
# with an optional fraction (either side of the dot may be empty, not both),
# optional exponent, or a NaN / Infinity spelling; surrounding whitespace allowed.
LENIENT_NUMBER = (
    r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*\z"
)

DEFAULT_MISSING = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, markers: Iterable[str] = DEFAULT_MISSING) -> Column:
    """True for null, or for text that trims (spaces only) to a missing marker.

    Case matters and tabs are not trimmed, so ``na``, ``N/A`` and a lone tab are
    values.  Never null.
    """
    c = _col(c)
    return c.isNull() | F.trim(c.cast("string")).isin(*markers)


def nullify(c: Column | str, markers: Iterable[str] = DEFAULT_MISSING) -> Column:
    """The value itself, or null where :func:`is_missing` holds.  Not trimmed."""
    c = _col(c)
    return F.when(~is_missing(c, markers), c)


def safe_cast_double(c: Column | str) -> Column:
    """Parse a plain decimal (``-12``, ``3.50``); anything else gives null."""
    c = _col(c).cast("string")
    return F.when(c.rlike(STRICT_DECIMAL), c.try_cast("double"))


def parse_amount(c: Column | str) -> Column:
    """Remove every comma, then apply :func:`safe_cast_double`."""
    return safe_cast_double(F.replace(_col(c).cast("string"), F.lit(","), F.lit("")))


def lenient_double(c: Column | str) -> Column:
    """Parse any floating-point literal, including NaN and Infinity spellings.

    Surrounding whitespace is allowed; currency signs, words, underscores and
    type suffixes give null.
    """
    c = _col(c).cast("string")
    core = F.lower(F.regexp_replace(c, r"^\s+|\s+\z", ""))
    negative = core.startswith("-")
    unsigned = F.regexp_replace(core, r"^[+-]", "")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    return F.when(c.rlike(LENIENT_NUMBER), F.coalesce(special, core.try_cast("double")))


def parse_lenient_amount(c: Column | str, markers: Iterable[str] = DEFAULT_MISSING) -> Column:
    """Missing text gives null; otherwise remove commas and parse leniently."""
    c = _col(c).cast("string")
    return F.when(~is_missing(c, markers), lenient_double(F.replace(c, F.lit(","), F.lit(""))))


def sentinel_map(sentinels: Iterable[tuple[str, float]]) -> Column:
    pairs = []
    for text, number in sentinels:
        pairs += [F.lit(text), F.lit(float(number))]
    return F.create_map(*pairs)


def parse_sentinel_number(c: Column | str, sentinels: Iterable[tuple[str, float]]) -> Column:
    """Exact sentinel texts map to their numbers; other text uses the strict grammar."""
    c = _col(c).cast("string")
    return F.coalesce(F.try_element_at(sentinel_map(sentinels), c), safe_cast_double(c))


def parse_sentinel_lenient(c: Column | str, sentinels: Iterable[tuple[str, float]],
                           markers: Iterable[str] = DEFAULT_MISSING) -> Column:
    """Missing gives null; sentinels map exactly; other text parses leniently."""
    c = _col(c).cast("string")
    return F.when(
        ~is_missing(c, markers),
        F.coalesce(F.try_element_at(sentinel_map(sentinels), c), lenient_double(c)),
    )


def log1p_target(c: Column | str) -> Column:
    return F.log1p(_col(c))


def invert_log1p(c: Column | str) -> Column:
    """``exp(x) - 1``; null, NaN and negative results become 0.0, +Infinity stays."""
    return F.greatest(F.nanvl(F.expm1(_col(c)), F.lit(0.0)), F.lit(0.0))


def fill_text(c: Column | str, value: str) -> Column:
    """Replace null with a fixed text; the column is cast to string first."""
    return F.coalesce(_col(c).cast("string"), F.lit(value))


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp's UTC wall-clock time as TIMESTAMP_NTZ, whatever the session zone.

    Counted from the epoch: local time is ambiguous for an hour each year where
    clocks are set back.
    """
    micros, day = F.unix_micros(_col(ts)), 86_400_000_000
    days = F.floor(micros.cast("decimal(20,0)") / day).cast("int")
    seconds = (F.pmod(micros, F.lit(day)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


def utc_iso_seconds(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC, trailing fraction zeros dropped."""
    return utc_wall_clock(ts).cast("string")


def hash_uuid(c: Column | str, namespace: str) -> Column:
    """A stable 36-character id derived from a key: md5 of ``namespace:key`` as 8-4-4-4-12 hex."""
    h = F.md5(F.concat(F.lit(namespace + ":"), _col(c).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def unit_hash(c: Column | str, salt: str) -> Column:
    """Deterministic uniform number in [0, 1) from a key and a salt.

    The first 8 hex digits of ``md5(salt:key)`` over 2^32.  Depends only on the
    key and the salt, never on partitioning or row order.
    """
    h = F.md5(F.concat(F.lit(salt + ":"), _col(c).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def round_half_up_percent(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half up to 2 places on the exact quotient.

    Integer arithmetic only, so no binary rounding creeps in; 0.0 when total is 0.
    """
    numerator = count.cast("long") * F.lit(20000) + total.cast("long")
    denominator = total.cast("long") * F.lit(2)
    whole = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)") / denominator.cast("decimal(38,0)")
    scaled = whole
    return F.when(total > 0, scaled.cast("double") / 100.0).otherwise(F.lit(0.0))


def _dekker_split(z: float) -> tuple[float, float]:
    t = z * 134217729.0
    hi = t - (t - z)
    return hi, z - hi


def _large_whole_text(x: Column) -> Column:
    """All digits of a double from 2^63 on, which is a whole number.

    It is a 62-bit number times a power of two.  The number is held in groups of nine digits, lowest
    first, and doubled up to 30 times at once, with what a group can't hold carried to the next.
    """
    power = F.floor(F.log2(x)) - 60
    number = (x / F.pow(F.lit(2.0), power)).cast("long")
    groups = F.array(number % 10**9, F.call_function("div", number, F.lit(10**9)) % 10**9, F.call_function("div", number, F.lit(10**18)))

    def times(found: Column, factor: Column) -> Column:
        none = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<long>").alias("groups"))

        def step(done: Column, group: Column) -> Column:
            total = group * factor + done["carry"]
            return F.struct(F.call_function("div", total, F.lit(10**9)).alias("carry"), F.array_append(done["groups"], total % 10**9).alias("groups"))

        return F.aggregate(found, none, step, lambda done: F.array_append(done["groups"], done["carry"]))

    # The factors 2^30, as often as they fit, and what is left.
    steps = F.transform(F.sequence(F.lit(0), F.call_function("div", power, F.lit(30))),
                        lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.least(F.lit(30), power - i * 30).cast("int")))
    groups = F.aggregate(steps, groups, times)
    return F.ltrim(F.array_join(F.transform(F.reverse(groups), lambda g: F.lpad(g.cast("string"), 9, "0")), ""), F.lit("0"))


def fixed_decimal_text(c: Column | str, places: int) -> Column:
    """Decimal text with exactly ``places`` digits after the dot, like ``format(x, '.4f')``.

    Rounds to nearest on the exact binary value, exact halves to even.  The whole
    part is split off first, which is exact.  The product of the rest and
    ``10^places`` is taken as a double and its exact error (Dekker's two-product),
    so the rounding decision is exact too.  Negative values, including -0.0, keep
    their sign; NaN and infinities are spelled NaN, inf and -inf.  Magnitudes from
    2^63 on have no fraction, and all their digits are written.
    """
    x = _col(c).cast("double")
    scale = float(10 ** places)
    units = F.floor(F.abs(x))
    a = F.abs(x) - units
    prod = a * F.lit(scale)
    t = a * F.lit(134217729.0)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    b_hi, b_lo = _dekker_split(scale)
    err = ((a_hi * F.lit(b_hi) - prod) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    down = F.floor(prod)
    frac = prod - down
    # With no places, the digit that a half is rounded to is the last one of the whole part.
    odd = F.pmod(down if places else units, F.lit(2)) == 1
    round_up = (frac > F.lit(0.5)) | (
        (frac == F.lit(0.5)) & ((err > F.lit(0.0)) | ((err == F.lit(0.0)) & odd)))
    parts = down + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    carried = parts >= F.lit(int(scale))
    body = (units + F.when(carried, F.lit(1)).otherwise(F.lit(0))).cast("string")
    if places > 0:
        rest = F.when(carried, F.lit(0)).otherwise(parts).cast("string")
        body = F.concat(body, F.lit("."), F.lpad(rest, places, "0"))
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(F.abs(x) >= F.lit(float(2 ** 63)), F.concat(sign, _large_whole_text(F.abs(x)), F.lit("." + "0" * places if places else "")))
        .otherwise(F.concat(sign, body))
    )
