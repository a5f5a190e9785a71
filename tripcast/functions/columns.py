"""Column helpers: NaN handling, rounding, ratios and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even; adding 0.0 turns -0.0 into 0.0."""
    return F.bround(c, places) + F.lit(0.0)


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, as SQL reports do."""
    return F.round(c, places) + F.lit(0.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.try_divide(num, F.when(den != 0, den))


def hash_unit32(seed_text: str, key: Column) -> Column:
    """First 8 hex digits of md5(seed_text || key) as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(seed_text), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def year_month(ts: Column) -> Column:
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def day_number(ts: str) -> Column:
    """Days from 1970-01-01 to a timestamp's date."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")


def day_micros(ts: str) -> Column:
    """Microseconds since midnight by the clock, whatever the session's time zone."""
    return ((F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000
            + (F.expr(f"extract(SECOND FROM {ts})") * 1_000_000).cast("long"))
