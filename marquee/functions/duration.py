"""Free-text running times in hours and minutes to total minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.functions.text import SPACE

# Hours with optional minutes, or minutes alone ("1h 42m", "102 min").
DURATION = rf"(\d+){SPACE}*ho?u?r?s?{SPACE}*(\d*)|(\d+){SPACE}*m"


def parse_duration(text: Column) -> Column:
    """Minutes as DOUBLE: group 3 if non-zero, else 60 x hours + minutes.

    Empty or unmatched groups count as 0, so text without a match gives 0,
    while NULL text stays NULL.
    """
    return let(text, _parse_duration)


def _parse_duration(text: Column) -> Column:
    hours, minutes, alone = (
        F.coalesce(F.nullif(F.regexp_extract(text, DURATION, i), F.lit("")).try_cast("double"), F.lit(0.0))
        for i in (1, 2, 3)
    )
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(alone != 0, alone)
        .otherwise(hours * 60 + minutes)
    )
