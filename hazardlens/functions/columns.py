"""Column expressions for storm records, county keys and rounding.

Everything here is a plain ``Column`` built from Spark SQL functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name pattern of a yearly storm-event details file on the file server.
DETAILS_FILE_PATTERN = r"^StormEvents_details-ftp_v1\.0_d(\d{4})_c.*\.csv\.gz"
# Revision stamp: the eight characters after "_c" that follows the four-digit year.
REVISION_PATTERN = r"_d\d{4}_c(.{8})"

# County keys kept by the range rule: inclusive string bounds, and no "99" state.
FIPS_LOW = "01001"
FIPS_HIGH = "56045"
UNKNOWN_STATE = "99"
UNKNOWN_COUNTY = "999"

CASUALTY_COLUMNS = ("INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT")
DIRECT_CASUALTY_COLUMNS = ("INJURIES_DIRECT", "DEATHS_DIRECT")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def year_from_filename(name: str | Column, pattern: str = DETAILS_FILE_PATTERN) -> Column:
    """Four-digit year captured by ``pattern``, or NULL when the name does not match."""
    captured = F.regexp_extract(col(name), pattern, 1)
    return F.when(captured != "", captured.cast("int"))


def revision_stamp(name: str | Column) -> Column:
    """The eight-character revision stamp of a details file name (NULL if absent)."""
    captured = F.regexp_extract(col(name), REVISION_PATTERN, 1)
    return F.when(captured != "", captured)


def _month(yearmonth: Column) -> Column:
    return F.pmod(yearmonth, F.lit(100))


def _year(yearmonth: Column) -> Column:
    return F.floor(yearmonth / 100).cast("int")


def _in_calendar(yearmonth: Column) -> Column:
    """Whether ``YYYYMM`` names a year from 1 to 9999; the month may still be wrong."""
    return yearmonth.between(100, 999999)


def date_problem(yearmonth: str | Column, day: str | Column) -> Column:
    """Why ``YYYYMM`` and a day do not form a calendar date, or NULL when they do.

    'null_day' when the day is missing, 'bad_month' when the month is not 1-12,
    'bad_day' when the day does not exist in that month, or the month in no year.
    """
    ym, d = col(yearmonth), col(day)
    first = F.make_date(_year(ym), _month(ym), F.lit(1))
    return (
        F.when(d.isNull(), F.lit("null_day"))
        .when(ym.isNull() | ~_month(ym).between(1, 12), F.lit("bad_month"))
        .when(~_in_calendar(ym) | (d < 1) | (d > F.dayofmonth(F.last_day(first))), F.lit("bad_day"))
    )


def event_date(yearmonth: str | Column, day: str | Column) -> Column:
    """Calendar date from ``YYYYMM`` and a day of month; NULL when impossible.

    The time-zone-free timestamp builder returns NULL for an impossible date
    instead of raising, and keeps the expression small for the optimizer.
    """
    ym = col(yearmonth)
    zero = F.lit(0)
    return F.when(_in_calendar(ym), F.to_date(
        F.try_make_timestamp_ntz(_year(ym), _month(ym), col(day), zero, zero, zero)))


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\r\f\v"


def trimmed(text: Column) -> Column:
    """Text without white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def plain_number(raw: str | Column, kind: str) -> Column:
    """Text read as a number of type ``kind``; NULL when it is none, or a fraction where a whole one is due."""
    text = trimmed(col(raw))
    if kind == "double":
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    number = F.when(text.rlike(NUMBER), text.try_cast("decimal(38,10)"))
    return F.when(number == F.floor(number), number.try_cast(kind))


def _padded_code(raw: str | Column, width: int, unknown: str) -> Column:
    """A typed code ('6', '06', '6.0') as text: trimmed, fractions truncated, padded with zeros
    to ``width`` and never cut. Anything but a finite number gives ``unknown``.
    """
    typed = col(raw).cast("string")

    def number_as_code(parsed: Column) -> Column:
        return (F.when(F.abs(parsed) < F.lit(1e15), F.format_string(f"%0{width}d", parsed.cast("long")))
                .when(F.abs(parsed) < F.lit(float("inf")), F.format_string("%.0f", parsed))
                .otherwise(F.lit(unknown)))

    def other_code(text: Column) -> Column:
        # The pattern is checked first, since a cast alone also reads "6D" and "1f".
        return once(F.when(text.rlike(NUMBER), text.try_cast("double")), number_as_code)

    # Nearly all codes are short digits, perhaps with a fraction, which padding alone settles. The rest is kept
    # out of the generated code: queries name a code many times, and Java doesn't compile very long methods.
    return (F.when(typed.rlike(rf"^[0-9]{{1,{width}}}(\.[0-9]{{0,6}})?\z"), F.lpad(F.substring_index(typed, ".", 1), width, "0"))
            .otherwise(once(trimmed(typed), other_code)))


def padded_state(raw: str | Column) -> Column:
    """State code as typed to two digits; unreadable gives '99'."""
    return _padded_code(raw, 2, UNKNOWN_STATE)


def padded_county(raw: str | Column) -> Column:
    """County code as typed to three digits; unreadable gives '999'."""
    return _padded_code(raw, 3, UNKNOWN_COUNTY)


def compose_fips(state: str | Column, county: str | Column) -> Column:
    """Five-character county key from the raw state and county codes."""
    return F.concat(padded_state(state), padded_county(county))


def fips_in_range(fips: str | Column, low: str = FIPS_LOW, high: str = FIPS_HIGH) -> Column:
    """The county range rule: inclusive string range and no '99' state prefix."""
    c = col(fips)
    return c.between(F.lit(low), F.lit(high)) & ~c.startswith("99")


def county_from_geo_id(geo_id: str | Column) -> Column:
    """County key of a census unit: the last five characters of its GEO_ID."""
    return F.right(col(geo_id), F.lit(5))


def state_of(fips: str | Column) -> Column:
    """State key: the first two characters of a county key."""
    return F.left(col(fips), F.lit(2))


def any_positive(columns) -> Column:
    """True when any of the columns is above 0; a NULL never counts."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(col(c) > 0, F.lit(False))
    return cond


def null_as_zero_sum(columns) -> Column:
    """Row-wise sum of columns with NULL taken as 0."""
    total = F.lit(0).cast("long")
    for c in columns:
        total = total + F.coalesce(col(c), F.lit(0)).cast("long")
    return total


def dollars(damage: str | Column) -> Column:
    """Damage as reported ('12.50K', '3M', '250') in dollars; NULL when it can't be read."""
    text = F.upper(trimmed(col(damage)))
    number = F.regexp_extract(text, r"^([0-9]+([.][0-9]+)?)[KMB]?$", 1).try_cast("double")
    unit = (F.when(text.endswith("K"), 1e3).when(text.endswith("M"), 1e6)
            .when(text.endswith("B"), 1e9).otherwise(1.0))
    return number * unit


def safe_column_name(label: str | Column) -> Column:
    """Pivot column name of an event label.

    Lower-cased; space, '-', '.' and '/' become '_'; parentheses are dropped.
    """
    return F.translate(F.lower(col(label)), " -./()", "____")


def round_half_even(x: str | Column, places: int = 4) -> Column:
    """Scale, round half to even, scale back (the rounding of NumPy's ``round``)."""
    scale = float(10 ** places)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def prob_at_least_one(rate: str | Column) -> Column:
    """Poisson chance of at least one event in a year: 1 - exp(-rate)."""
    return F.lit(1.0) - F.exp(-col(rate))
