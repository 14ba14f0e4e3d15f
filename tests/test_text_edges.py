"""Text rules on inputs that scraped pages and broken exports hold; all rows are made up for the tests."""

from pyspark.sql import functions as F

from marquee.functions.dates import parse_free_date
from marquee.functions.duration import parse_duration
from marquee.functions.money import parse_money
from marquee.functions.numbers import is_decimal_text, is_integer_text, iso_date
from marquee.functions.text import strip_footnotes


def one(spark, column):
    return spark.range(1).select(column).first()[0]


def test_no_break_spaces_count_as_white_space(spark):
    assert one(spark, parse_money(F.lit("$12.5\u00a0million"))) == 12_500_000
    assert str(one(spark, parse_free_date(F.lit("March\u00a015, 1995")))) == "1995-03-15"
    assert one(spark, parse_duration(F.lit("102\u00a0minutes"))) == 102
    assert one(spark, strip_footnotes(F.lit("$45 million[3]\u00a0(est.)"))) == "$45 million(est.)"


def test_text_with_a_trailing_line_break_is_not_a_number_or_date(spark):
    assert not one(spark, is_integer_text(F.lit("12\n")))
    assert not one(spark, is_decimal_text(F.lit("1.5\n")))
    assert one(spark, iso_date(F.lit("1995-03-15\n"))) is None
