"""Python literals in catalog text, against Python's own parser."""

import ast

import pytest
from pyspark.sql import functions as F

from marquee.functions.literals import dict_value, dicts
from marquee.plans.catalog import ENTITY_KEYS, catalog_entities
from marquee.sources.tables import read_table

NAMES = ["Drama", "Children's", 'say "hi"', "both ' and \"", "back\\slash", "tab\tline\nend", "no\xa0break", "é 電影", "\U000e0041", "'name': 'x'", "}, {", "", " a ", "x" * 50_000 + "'" * 20_000 + '"']


def test_names_come_back_as_they_were(spark):
    text = repr([{"id": i, "name": name} for i, name in enumerate(NAMES)])
    row = spark.createDataFrame([(text,)], "t string").select(F.transform(dicts(F.col("t")), lambda d: F.struct(dict_value(d, "id"), dict_value(d, "name"), dict_value(d, "other")))).first()[0]
    assert [tuple(r) for r in row] == [(str(i), name, None) for i, name in enumerate(NAMES)]


@pytest.mark.parametrize(("text", "count"), [
    ("[]", 0), ("[{}]", 1), ("[{'id': None, 'name': None}]", 1), ("[{'id': 1}", None), ("{'id': 1}", None), ("[{'id': 1}] x", None), ("", None), (None, None), ("[1]", None), ("[{'id': 1,}]", None),
])
def test_only_whole_lists_of_dicts_count(spark, text, count):
    found = spark.createDataFrame([(text,)], "t string").select(dicts(F.col("t"))).first()[0]
    assert (None if found is None else len(found)) == count


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_catalog_entities(spark, data_root, size):
    want = []
    for row in read_table(spark, f"{data_root}/{size}", "film_catalog").distinct().filter("adult = 'False'").collect():
        for field, key in ENTITY_KEYS.items():
            try:
                value = ast.literal_eval(row[field] or "None")
            except (SyntaxError, ValueError):
                continue
            items = [value] if isinstance(value, dict) and field == "belongs_to_collection" else value if isinstance(value, list) else []
            want += [(row.id, row.imdb_id, field, i, None if d.get(key) is None else str(d[key]), d.get("name")) for i, d in enumerate(items, 1) if isinstance(d, dict)]
    assert sorted(map(tuple, catalog_entities(spark, f"{data_root}/{size}").collect()), key=str) == sorted(want, key=str)
    assert want
