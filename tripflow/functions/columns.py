"""Column expressions shared by the loaders and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.functions.trip_schema import FALSE_TOKENS, NULL_TOKENS, TRUE_TOKENS

_MONTH_PATTERN = r"(\d{4}-\d{2})"


def cents(col: Column | str) -> Column:
    """Amount in whole cents: x * 100 rounded half away from zero, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100)).cast("bigint")


def file_month(source_file: Column | str = "source_file") -> Column:
    """``YYYY-MM`` taken from a monthly file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, _MONTH_PATTERN, 1)


def month_start(file_month_col: Column | str) -> Column:
    """First instant of a ``YYYY-MM`` month as a zone-less timestamp."""
    c = F.col(file_month_col) if isinstance(file_month_col, str) else file_month_col
    return F.to_timestamp_ntz(F.concat(c, F.lit("-01 00:00:00")))


# Zone-less timestamps (timestamp_ntz) must give the same answers in every
# session time zone.  date_trunc, date_format and timestamp_diff pass such
# values through the session zone (a clock time inside a daylight-saving gap
# moves), so truncation, month keys and durations are built from the date
# and clock parts, which are zone-free.

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_start(ts: Column | str) -> Column:
    """A zone-less timestamp truncated to its hour."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a zone-less timestamp."""
    c = _c(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)
            + F.second(c)).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    fraction = (F.date_part(F.lit("SECOND"), _c(ts)) * 1_000_000).cast("bigint") % 1_000_000
    return epoch_seconds(ts) * 1_000_000 + fraction


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)


def null_if_token(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL where the text equals one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None,
                    tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn missing-value tokens into NULL in the text columns of ``df``."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    wanted = text_cols if columns is None else [c for c in columns if c in text_cols]
    toks = list(tokens)
    return df.withColumns({c: null_if_token(c, toks) for c in wanted})


def _bad_value(name: str, type_name: str, raw: Column) -> Column:
    return F.raise_error(F.concat(
        F.lit(f"cannot read column {name} as {type_name}: '"), raw, F.lit("'")))


def integer_value(raw: Column) -> Column:
    """Text read as a 64-bit integer; accepts ``1.0`` and ``1e3``, NULL otherwise.

    Plain digits are cast as they are.  Other text goes through a wide decimal (a
    cheap parse, unlike a failing integer cast), so values above 2**53 stay exact.
    """
    d = raw.try_cast("decimal(38,18)")
    return (F.when(raw.rlike(r"^[+-]?[0-9]{1,18}\z"), raw.cast("bigint"))
            .when(d == F.floor(d), d.try_cast("bigint")))


def double_value(raw: Column) -> Column:
    return raw.try_cast("double")


def timestamp_value(raw: Column) -> Column:
    return raw.try_cast("timestamp_ntz")


def strict_cast(raw: Column | str, name: str, type_name: str) -> Column:
    """Convert text to ``type_name``; a value that does not convert raises.

    NULL stays NULL.  Supported types: bigint, double, string, boolean,
    timestamp_ntz.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    if type_name == "string":
        return r
    if type_name == "bigint":
        v = integer_value(r)
    elif type_name == "double":
        v = double_value(r)
    elif type_name in ("timestamp_ntz", "timestamp"):
        v = timestamp_value(r)
    elif type_name == "boolean":
        v = boolean_value(r)
    else:
        raise ValueError(f"unsupported type {type_name}")
    return F.coalesce(v, F.when(r.isNotNull(), _bad_value(name, type_name, r).cast(type_name)))


def boolean_value(raw: Column) -> Column:
    return (F.when(raw.isin(list(TRUE_TOKENS)), F.lit(True))
            .when(raw.isin(list(FALSE_TOKENS)), F.lit(False)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert named text columns to the given types; other columns untouched.

    A declared name missing from ``df`` is ignored.  A value that does not
    convert makes the job fail when the column is computed.
    """
    present = {k: v for k, v in types.items() if k in df.columns}
    return df.withColumns({k: strict_cast(k, k, v) for k, v in present.items()})


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse named text columns as zone-less timestamps; a missing one is an error."""
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing date columns: {missing}")
    return df.withColumns({c: strict_cast(c, c, "timestamp_ntz") for c in cols})


def with_constant(df: DataFrame, name: str, value: int) -> DataFrame:
    """Add an integer parameter as a constant 64-bit column."""
    return df.withColumn(name, F.lit(int(value)).cast("bigint"))
