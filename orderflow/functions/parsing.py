"""Parsing of the text that the feeds deliver.

All functions return Spark ``Column`` expressions built from built-in
functions, so they run inside whole-stage code generation.  Strict parsers
raise a runtime error for text they cannot read; that error fails the job
whatever the session's ANSI setting, which is what a strict load needs.
"""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Invoice time as month/day/four-digit year hour:minute, padded or not.
INVOICE_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_separators(c) -> Column:
    """Remove every comma (thousands separator) from numeric text."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def try_parse_number(c, scale: int = 0) -> Column:
    """Read a plain decimal number, rounding halves away from zero.

    Anything else (empty text, ``n/a``, ``$5``, exponents, numbers with more
    digits than the type holds) gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(T.DecimalType(38, scale)))


def parse_number(c, scale: int = 0, what: str = "number") -> Column:
    """Strict form of :func:`try_parse_number`: NULL stays NULL, bad text fails the job."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast(T.DecimalType(38, scale)))
            .when(c.rlike(PLAIN_DECIMAL), c.cast(T.DecimalType(38, scale)))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a valid {what}: '"), c, F.lit("'")))
                       .cast(T.DecimalType(38, scale))))


def parse_day_first_date(c, what: str = "date") -> Column:
    """Strictly read ``DD-MM-YYYY``; NULL stays NULL, an invalid day fails the job."""
    c = _col(c)
    parsed = F.try_to_date(c, "dd-MM-yyyy")
    return (F.when(c.isNull() | parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"not a valid {what}: '"), c, F.lit("'")))
                       .cast(T.DateType())))


def try_parse_invoice_time(c) -> Column:
    """Read ``M/D/YYYY H:MM`` (zero padding optional) as a timestamp without zone, else NULL."""
    c = _col(c)
    # Other text is NULL before the split, not after it: outside a condition, Spark splits once for all five fields.
    part = F.split(F.when(c.rlike(INVOICE_TIME), c), "[/ :]")
    fields = [F.get(part, i).cast("int") for i in range(5)]
    return F.try_make_timestamp_ntz(fields[2], fields[0], fields[1], fields[3], fields[4], F.lit(0))


def require_parsed(text, parsed, what: str, data_type) -> Column:
    """``parsed`` where the text was NULL or readable; a non-NULL unreadable text fails the job."""
    text, parsed = _col(text), _col(parsed)
    return (F.when(text.isNull() | parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"not a valid {what}: '"), text, F.lit("'")))
                       .cast(data_type)))


def parse_invoice_time(c, what: str = "invoice date") -> Column:
    """Strict form of :func:`try_parse_invoice_time`: a non-NULL unreadable time fails the job."""
    return require_parsed(c, try_parse_invoice_time(c), what, T.TimestampNTZType())


def parse_timestamp(c, fmt: str = "M/d/yyyy H:mm", what: str = "timestamp") -> Column:
    """Strictly read a timestamp without time zone in the Spark datetime pattern ``fmt``.

    The invoice pattern ``M/d/yyyy H:mm`` (zero padding optional) uses
    :func:`parse_invoice_time`; other patterns are read with ``try_to_timestamp``
    and turned into a wall-clock time without zone.  A non-NULL unreadable text
    fails the job.
    """
    c = _col(c)
    if fmt == "M/d/yyyy H:mm":
        return parse_invoice_time(c, what)
    parsed = F.to_timestamp_ntz(F.try_to_timestamp(c, F.lit(fmt)).cast(T.StringType()))
    return require_parsed(c, parsed, what, T.TimestampNTZType())


def parse_month_label(c, century_start: int = 1970) -> Column:
    """First day of the month named by a ``Mon-YY`` label such as ``Apr-18``.

    Two-digit years map into the hundred years starting at ``century_start``
    (``Apr-95`` is 1995-04-01 and ``Apr-18`` is 2018-04-01 with the default).
    A label of any other form gives NULL.
    """
    c = _col(c)
    pattern = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")-([0-9]{2})$"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.regexp_extract(c, pattern, 1)).cast("int")
    yy = F.regexp_extract(c, pattern, 2).cast("int")
    base = century_start - century_start % 100
    year = F.when(yy + base >= century_start, yy + base).otherwise(yy + base + 100)
    return F.when(c.rlike(pattern), F.make_date(year, month, F.lit(1)))


def year_month(c):
    """Calendar year and month (1-12) of a date or timestamp, as two int columns."""
    c = _col(c)
    return F.year(c).cast("int"), F.month(c).cast("int")


def line_amount(quantity, price, scale: int = 0) -> Column:
    """Quantity times unit price; keeps the sign and propagates NULL."""
    return (_col(quantity) * _col(price)).cast(T.DecimalType(38, scale))


def target_variance(actual, target) -> Column:
    """Actual minus target; NULL if either is NULL."""
    return (_col(actual) - _col(target)).cast(T.DecimalType(38, 0))
