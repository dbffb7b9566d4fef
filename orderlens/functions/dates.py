"""Reading the order date text into a timestamp without time zone.

Three layouts are accepted, tried in order: year-month-day hour:minute:second,
year-month-day and day-month-year. The year has four digits; other fields may
lack zero padding. Only real calendar dates and times are accepted. The layout
is checked with a regular expression, the fields are split apart and assembled
with ``try_make_timestamp_ntz``, so the result does not depend on the session
time zone and an impossible date gives null instead of an error.

On a DataFrame, :func:`with_order_dates` computes the stripped text, its fields
and the timestamp in three stacked projections, so each is computed once per
row inside one generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import strip_white_space

# Year-month-day, optionally followed by hour:minute:second; fields split on '-', ' ' and ':'.
YEAR_FIRST_LAYOUT = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?$"
DAY_FIRST_LAYOUT = r"^\d{1,2}-\d{1,2}-\d{4}$"


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    An expression that refers to the same costly sub-expression several times is
    otherwise copied into every reference (and again into pushed-down filters);
    binding it keeps the plan linear in size and the work done once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def date_fields(text: Column) -> Column:
    """The fields of stripped date text, split on '-', ' ' and ':'."""
    return F.split(text, "[- :]")


def timestamp_from_fields(text: Column, parts: Column) -> Column:
    """The timestamp of stripped date text ``text`` whose fields are ``parts``; null where no layout fits."""
    def field(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    def time_field(i: int) -> Column:
        return F.coalesce(field(i), F.lit(0))

    # Years start at 1; Python has no year 0.
    zero = F.lit(0)
    # make_timestamp reads a second of 60 as the next minute; that is no real time.
    real_time = (time_field(4) < 24) & (time_field(5) < 60) & (time_field(6) < 60) & (field(1) > 0)
    year_first = F.when(real_time, F.try_make_timestamp_ntz(field(1), field(2), field(3), time_field(4),
                                                             time_field(5), time_field(6)))
    day_first = F.when(field(3) > 0, F.try_make_timestamp_ntz(field(3), field(2), field(1), zero, zero, zero))
    return F.when(text.rlike(YEAR_FIRST_LAYOUT), year_first).when(text.rlike(DAY_FIRST_LAYOUT), day_first)


def parse_order_date(c: Column | str) -> Column:
    """Timestamp without zone from the raw order date text, null where nothing fits.

    A single column expression, for use anywhere a column is expected; on a
    whole table :func:`with_order_dates` does the same work faster.
    """
    text = strip_white_space(F.col(c) if isinstance(c, str) else c)
    return bind(text, lambda t: bind(date_fields(t), lambda parts: timestamp_from_fields(t, parts)))


def with_order_dates(df: DataFrame, col: str = "order_date") -> DataFrame:
    """``df`` with the text column ``col`` read into a timestamp without zone, columns in place."""
    cols = df.columns
    staged = (df.withColumn("_date_text", strip_white_space(col))
              .withColumn("_date_parts", date_fields(F.col("_date_text")))
              .withColumn("_date_value", timestamp_from_fields(F.col("_date_text"), F.col("_date_parts"))))
    return staged.select(*[F.col("_date_value").alias(c) if c == col else F.col(f"`{c}`") for c in cols])


def start_of_day(d: Column) -> Column:
    """Midnight of a date, as a timestamp without zone."""
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))
