"""The first date in free text, in one of four forms.

Forms, tried in order at each position (month names are case-sensitive):

1. ``March 15, 1995`` - month name, a day starting with 1, 2 or 3, year;
2. ``1995-03-15`` - year, month, day with any single separators;
3. ``March 1995`` - month name and year, giving the first of the month;
4. ``1995`` - a bare year, giving 1 January.

Days 1-9 do not fit forms 1 and 2, so such text falls through to the year.
Impossible dates give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.functions.numbers import safe_date
from marquee.functions.text import SPACE

# The twelve English month names, in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"
DATE_FORM_ONE = _MONTH + rf"{SPACE}[123]\d,{SPACE}\d{{4}}"
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"
DATE_FORM_THREE = _MONTH + rf"{SPACE}\d{{4}}"
DATE_FORM_FOUR = r"\d{4}"
DATE_TOKEN = "(?s)" + "|".join((DATE_FORM_ONE, DATE_FORM_TWO, DATE_FORM_THREE, DATE_FORM_FOUR))


def date_token(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(DATE_TOKEN))


def token_to_date(token: Column) -> Column:
    return let(token, _token_to_date)


def _token_to_date(token: Column) -> Column:
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(token, "^(" + _MONTH + ")", 1))
    last4 = F.substring(token, -4, 4)
    one = safe_date(last4, month_no, F.regexp_extract(token, rf"{SPACE}([123]\d),", 1))
    two = safe_date(F.substring(token, 1, 4), F.substring(token, 6, 2), F.substring(token, 9, 2))
    three = safe_date(last4, month_no, F.lit(1))
    four = safe_date(token, F.lit(1), F.lit(1))
    return (
        F.when(token.rlike("^" + DATE_FORM_ONE + "$"), one)
        .when(token.rlike("(?s)^" + DATE_FORM_TWO + "$"), two)
        .when(token.rlike("^" + DATE_FORM_THREE + "$"), three)
        .when(token.rlike("^" + DATE_FORM_FOUR + "$"), four)
    )


def parse_free_date(text: Column, on_error: str = "null") -> Column:
    """First date in free text as a DATE, or NULL.

    An impossible date such as ``February 30, 1995`` gives NULL, or with
    ``on_error='raise'`` fails the job.
    """
    if on_error == "raise":
        return let(date_token(text), lambda t: let(token_to_date(t), lambda d: F.when(
            t.isNotNull() & d.isNull(), F.raise_error(F.concat(F.lit("not a calendar date: "), t))
        ).otherwise(d).cast("date")))
    return token_to_date(date_token(text))
