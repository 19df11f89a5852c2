"""Column expressions shared by the audit, the cleaner and the quarantine.

Every rule is a plain ``pyspark.sql.functions`` expression, so it runs inside
whole-stage code generation and is pushed down wherever Catalyst can.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that count as a missing value when they make up the whole field
# (case-sensitive, untrimmed). These are the default missing-value markers of
# the CSV reader the telemetry platform was first built on.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The only accepted reading and event time layout.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Optional sign, digits, optional fraction, optional exponent; white space
# around the number is ignored.
NUMBER_SHAPE = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"

# Valid ranges, bounds included.
TEMPERATURE_RANGE = (-50.0, 100.0)
POWER_RANGE = (0.0, 2000.0)

# One reading stands for a quarter of an hour of power draw.
HOURS_PER_READING = 0.25

# Hours after which a reading is late relative to the newest reading.
LATE_AFTER_HOURS = 24

# Exact arithmetic on measures: readings are carried as decimals with this
# many fraction digits when sums must be exact and rounding must be half up.
EXACT_SCALE = 18
EXACT_TYPE = f"decimal(28,{EXACT_SCALE})"

MEASURES = ("temperature", "humidity", "pressure", "vibration", "power_consumption")


def null_tokens_to_null(c: Column | str) -> Column:
    """The value, or null when it is null or exactly one of ``NULL_TOKENS``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


# White space stripped from both ends of ids and numbers: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove spaces, tabs and line breaks at both ends (``trim`` only drops spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_number(c: Column | str) -> Column:
    """True when the text reads as a number; null text gives false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(NUMBER_SHAPE), F.lit(False))


def number_value(c: Column | str) -> Column:
    """The text's value as a double when it reads as a number, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_number(col), strip_ws(col).try_cast("double"))


def non_number_text(c: Column | str) -> Column:
    """The text itself when it does not read as a number, else null.

    Together with :func:`number_value` this gives the comparison key of a
    measure: equal numbers compare by value, anything else by exact text.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_number(col), col)


def computed_once(df: DataFrame, cols: list[Column]) -> DataFrame:
    """``df`` with derived columns that are evaluated exactly once per row.

    Catalyst pushes a filter below a projection by copying the projected
    expressions into the predicate, so a predicate that tests a costly parsed
    value twice (a range test) parses it twice, and large inlined predicates
    can exceed the code-generation limits. Emitting the derived columns from a
    one-row generator keeps them below every later filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def parse_time(c: Column | str) -> Column:
    """The instant named by an exact ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The shape test rejects fractions, ``T`` separators, zones and padding; the
    parser then rejects impossible calendar dates and clock fields.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(TIME_SHAPE), F.try_to_timestamp(col, F.lit(TIME_FORMAT)))


def is_valid_time(c: Column | str) -> Column:
    return parse_time(c).isNotNull()


def in_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Bounds-inclusive range test; null stays null."""
    lo, hi = bounds
    return value.between(F.lit(lo), F.lit(hi))


def out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """True only for a number strictly outside the bounds."""
    lo, hi = bounds
    return F.coalesce((value < F.lit(lo)) | (value > F.lit(hi)), F.lit(False))


def exact(value: Column) -> Column:
    """A double reading as an exact decimal (its shortest decimal text)."""
    return value.cast(EXACT_TYPE)


def energy_kwh(power_sum_exact: Column, hours: float = HOURS_PER_READING) -> Column:
    """Energy of a summed exact power at ``hours`` per reading, still exact.

    The hours enter as the narrowest exact decimal, so the product keeps every
    fraction digit instead of losing scale to the 38-digit cap.
    """
    return power_sum_exact * F.lit(Decimal(str(hours)))


def floor_divide(a: Column, b: Column) -> Column:
    """Exact integer quotient of two non-negative whole decimals."""
    a0 = a.cast("decimal(38,0)")
    b0 = b.cast("decimal(38,0)")
    return ((a0 - F.pmod(a0, b0)) / b0).cast("decimal(38,0)")


def round_half_up_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``round(num / den, places)``, ties away from zero, computed exactly.

    ``num`` and ``den`` are integers or decimals with at most 18 fraction
    digits. The quotient is formed in integer units, so a true tie is
    recognised as one; double and fixed-scale decimal division both blur ties
    in the last digits. Null when ``den`` is 0 or null.
    """
    units = 10 ** EXACT_SCALE
    n = (num.cast(f"decimal(38,{EXACT_SCALE})") * F.lit(units)).cast("decimal(38,0)")
    d = (den.cast(f"decimal(38,{EXACT_SCALE})") * F.lit(units)).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    an = F.abs(n)
    ad = F.abs(d)
    q = floor_divide(an * F.lit(2 * 10 ** places) + ad, ad * F.lit(2))
    signed = F.when(negative, -q).otherwise(q)
    return F.when(ad != 0, signed.cast("double") / F.lit(float(10 ** places)))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Half-up rounding of an exact decimal, returned as double."""
    return F.round(value, places).cast("double")
