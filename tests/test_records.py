"""Irregular records: parsing, key screening, folding, renames and wide tables.

The records below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from marquee.functions.json_cells import cell_array, cell_text, json_kind, string_value, value_of
from marquee.operators.records import (
    apply_renames, filter_by_keys, fold_keys, key_counts, records_to_table, with_record,
)
from marquee.plans.infobox import ALT_TITLE_KEYS, SYNONYM_RENAMES, imdb_id, is_movie


def _records(spark, objs):
    rows = [(i, o if isinstance(o, str) else json.dumps(o)) for i, o in enumerate(objs)]
    return with_record(spark.createDataFrame(rows, "ord long, record string"), "record", "rec")


def _as_python(df, col="rec"):
    out = {}
    for r in df.select("ord", F.to_json(F.col(col)).alias("j")).collect():
        out[r["ord"]] = None if r["j"] is None else json.loads(r["j"])
    return out


def test_parse_keeps_nulls_and_exact_keys(spark):
    df = _records(spark, [{"Release date": "a", "Release Date": "b", "Productioncompany ": None},
                          "[1, 2]", "not json", '{"k": 1, "k": 2}'])
    got = _as_python(df)
    assert got[0] == {"Release date": "a", "Release Date": "b", "Productioncompany ": None}
    assert got[1] is None and got[2] is None
    assert got[3] == {"k": 2}


def test_movie_screen(spark):
    df = _records(spark, [
        {"imdb_link": "x/tt1234567", "Director": None},
        {"Director": "d"},
        {"imdb_link": "x", "Directed by": "d", "No. of episodes": 3},
        {"imdb_link": "x", "Starring": "s"},
        {"imdb_link": "x", "Directed by": ["a", "b"]},
    ])
    kept = sorted(r["ord"] for r in df.filter(is_movie(F.col("rec"))).collect())
    assert kept == [0, 4]


def test_imdb_id(spark):
    df = _records(spark, [{"imdb_link": "x/tt12345678/"}, {"imdb_link": "x/none"}, {"imdb_link": ["tt1234567"]},
                          {"imdb_link": "TT1234567"}, {}])
    got = dict(df.select("ord", imdb_id(F.col("rec")).alias("i")).collect())
    assert got == {0: "tt1234567", 1: None, 2: None, 3: None, 4: None}


def test_fold_alt_titles(spark):
    df = _records(spark, [{"French": "f", "Hangul": None, "title": "t"}, {"title": "t"}])
    got = _as_python(df.select("ord", fold_keys(F.col("rec"), ALT_TITLE_KEYS, "alt_titles").alias("rec")))
    assert got[0] == {"title": "t", "alt_titles": {"French": "f", "Hangul": None}}
    assert got[1] == {"title": "t"}


def test_synonym_renames(spark):
    df = _records(spark, [
        {"Screenplay by": "A", "Story by": "B"},
        {"Release date": "A", "Release Date": "B", "Released": "C"},
        {"Director": "A", "Directed by": None},
        {"Producer": "P", "Produced by": "Q", "Length": "90 min"},
        {"Original release": "O", "Release date": "R"},
        {"other": 1},
    ])
    got = _as_python(df.select("ord", apply_renames(F.col("rec"), SYNONYM_RENAMES).alias("rec")))
    assert got[0] == {"Writer(s)": "B"}
    assert got[1] == {"Release date": "C"}
    assert got[2] == {"Director": None}
    assert got[3] == {"Producer(s)": "P", "Running time": "90 min"}
    assert got[4] == {"Release date": "O"}
    assert got[5] == {"other": 1}


def test_cells(spark):
    df = _records(spark, [{"v": "s"}, {"v": ["$3 million", "(US)"]}, {"v": []}, {"v": ["a", 1]}, {"v": None},
                          {"v": 5}, {}])
    v = value_of(F.col("rec"), "v")
    got = {r["ord"]: (r["t"], r["a"], r["k"], r["s"]) for r in df.select(
        "ord", cell_text(v).alias("t"), cell_array(v).alias("a"), json_kind(v).alias("k"),
        string_value(v).alias("s")).collect()}
    assert got[0] == ("s", ["s"], "string", "s")
    assert got[1] == ("$3 million (US)", ["$3 million", "(US)"], "array", None)
    assert got[2] == ("", [], "array", None)
    assert got[3] == (None, ["a", "1"], "array", None)
    assert got[4] == (None, None, "null", None)
    assert got[5] == (None, ["5"], "number", None)
    assert got[6] == (None, None, None, None)


def test_key_filter_and_counts(spark):
    df = _records(spark, [{"a": 1, "b": None}, {"a": 2}, {"c": 3}])
    assert filter_by_keys(df, "rec", all_of=("a",), none_of=("b",)).count() == 1
    counts = dict((r["key"], r["records"]) for r in key_counts(df, "rec").collect())
    assert counts == {"a": 2, "b": 1, "c": 1}


def test_wide_table_renames_case_clashes(spark):
    df = _records(spark, [{"Budget": "x", "budget": "y"}, {"budget": None}])
    wide = records_to_table(df, "rec", keep=("ord",))
    assert wide.columns == ["ord", "Budget", "budget (2)"]
    rows = {r["ord"]: r for r in wide.select("ord", *[F.to_json(F.col(f"`{c}`")).alias(c) for c in wide.columns[1:]]).collect()}
    assert rows[1]["budget (2)"] is None


def test_read_json_records_array_and_lines(spark, scratch):
    from marquee.sources.json_records import read_json_records
    objs = [{"b": 1, "a": None}, {"c": ["x"]}, {"a": "z"}]
    with open(f"{scratch}/records.json", "w") as f:
        json.dump(objs, f)
    with open(f"{scratch}/records.jsonl", "w") as f:
        f.write("\n".join(json.dumps(o) for o in objs))
    for path, lines in ((f"{scratch}/records.json", False), (f"{scratch}/records.jsonl", True)):
        df = read_json_records(spark, path, lines=lines)
        got = [json.loads(r[0]) for r in df.orderBy("ord").select(F.to_json("rec")).collect()]
        assert got == objs


def test_row_counts_by_stage(spark):
    from marquee.operators.profiling import row_counts
    df = spark.range(10)
    got = [tuple(r) for r in row_counts({"all": df, "even": df.filter("id % 2 = 0")}).collect()]
    assert sorted(got) == [("all", 10), ("even", 5)]


def test_filter_non_text(spark):
    from marquee.operators.records import filter_non_text
    df = _records(spark, [{"v": "s"}, {"v": None}, {"v": [1]}, {"v": 2}, {}])
    cells = df.select("ord", value_of(F.col("rec"), "v").alias("v"))
    assert sorted(r["ord"] for r in filter_non_text(cells, "v").collect()) == [2, 3]


def test_json_array_is_read_in_small_splits(spark, scratch):
    """Made-up records with braces, quotes and backslashes inside strings, nested objects and long texts."""
    from marquee.sources.json_records import read_json_texts
    objs = [{"a": '}, {"b": 1}'}, {}, {"x": {"y": {"z": "\\"}}, "l": [{"k": "{"}, {}]}, {"q": '\\"}\\\\', "é": "line\nbreak"}, {"long": "{" * 500 + "\\" * 7}] * 9
    for name, text in {"plain": json.dumps(objs), "indented": json.dumps(objs, indent=2, ensure_ascii=False) + "\n", "mixed": json.dumps([1, "a } { b", None, *objs, ["c"], "}"]), "empty": " [ ] "}.items():
        with open(f"{scratch}/{name}.json", "w") as f:
            f.write(text)
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for name in ("plain", "indented", "mixed"):
            got = read_json_texts(spark, f"{scratch}/{name}.json")
            assert [json.loads(r.record) for r in got.orderBy("ord").collect()] == objs
        assert read_json_texts(spark, f"{scratch}/empty.json").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
