"""Splitting one CSV record held in a string column.

A record is well formed when it has exactly the expected number of
comma-separated fields, each optionally enclosed in double quotes, with a
doubled quote inside a quoted field standing for one quote.  Unterminated
quotes, stray quotes inside unquoted fields and empty records are malformed.
Validation and splitting run in the JVM: a record without any quote is
split on its commas (a plain split, cheap enough that Spark may repeat it
where it moves a filter), and only records holding quotes go through the
regular expressions.
"""

from pyspark.sql import Column, DataFrame, functions as F

# One field: a quoted field (doubled quotes inside) or an unquoted run without commas or quotes.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'


def record_pattern(n_fields: int) -> str:
    """Regular expression matching a whole record of exactly ``n_fields`` fields."""
    return rf'^(?:{FIELD})(?:,(?:{FIELD})){{{n_fields - 1}}}$'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unquoted(line: Column) -> Column:
    return F.instr(line, '"') == 0


def is_well_formed(line, n_fields: int) -> Column:
    """True when ``line`` is a well-formed record of ``n_fields`` fields (false for NULL)."""
    line = _col(line)
    plain = F.size(F.split(line, ",", -1)) == n_fields
    return F.coalesce(F.when(_unquoted(line), plain)
                      .otherwise(line.rlike(record_pattern(n_fields))), F.lit(False))


def record_parts(line) -> Column:
    """The raw (still quoted) fields of a well-formed record, as an array of strings."""
    line = _col(line)
    return F.when(_unquoted(line), _split_plain(line)).otherwise(_split_quoted(line))


def _split_plain(line: Column) -> Column:
    return F.split(line, ",", -1)


def _split_quoted(line: Column) -> Column:
    # A leading comma makes every field match start with a separator.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({FIELD})"), F.lit(1))


def _value(raw: Column) -> Column:
    return (F.when(raw.startswith('"'),
                   F.regexp_replace(F.regexp_replace(raw, r'^"|"$', ""), '""', '"'))
            .when(raw != "", raw))


def field_value(parts, i: int) -> Column:
    """Field ``i`` of :func:`record_parts`, unquoted; an empty unquoted field is NULL."""
    return _value(F.get(_col(parts), i))


def record_values(line) -> Column:
    """All fields of a well-formed record, unquoted, as an array; an empty unquoted field is NULL.

    For a whole record prefer this to :func:`field_value`: the unquoting
    repeated for every field makes a generated method too long for the JVM to
    compile, which then interprets it for every line.
    """
    line = _col(line)
    plain = F.transform(_split_plain(line), lambda raw: F.when(raw != "", raw))
    return F.when(_unquoted(line), plain).otherwise(F.transform(_split_quoted(line), _value))


def with_record_fields(df: DataFrame, line: str, names: list[str], keep: list[str] = ()) -> DataFrame:
    """The columns ``keep`` and the fields of every well-formed record in column ``line``, as columns ``names``.

    Other rows are left out; field values are those of :func:`record_values`.  A
    record is split on its commas once, which serves both to check and to read it.
    The fields leave through a generator (``inline``), which Catalyst does not push
    filters below: a later filter on a field then reads the finished
    field instead of repeating the split inside the predicate.
    """
    text = F.col(line)
    quoted = F.when(text.rlike(record_pattern(len(names))), F.transform(_split_quoted(text), _value))
    split = df.select(*keep, line, _split_plain(text).alias("__parts"))
    values = split.select(*keep, _unquoted(text).alias("__plain"), F.when(
        _unquoted(text), F.when(F.size("__parts") == len(names), F.col("__parts"))).otherwise(quoted).alias("__values"))
    # Empty text is NULL in a record without quotes; in others, what is still empty was quoted.
    value = lambda i: F.when(~F.col("__plain") | (F.get("__values", i) != ""), F.get("__values", i))
    fields = F.struct(*keep, *[value(i).alias(name) for i, name in enumerate(names)])
    return values.select(F.inline(F.when(F.col("__values").isNotNull(), F.array(fields))))


def csv_fields(line, n_fields: int) -> list:
    """The ``n_fields`` field values of a well-formed record, unquoted.

    An empty unquoted field is NULL; a quoted empty field is the empty string.
    Call only on well-formed records.  For many rows prefer computing
    :func:`record_values` once in a projection and taking fields after it.
    """
    values = record_values(line)
    return [F.get(values, i) for i in range(n_fields)]
