"""Null truth tables of joins, fills and filters; profiles and counts on small frames."""

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from marquee.operators.counts import group_count, pivot_counts
from marquee.operators.profiling import constant_columns, describe_numeric, histogram, profile_columns
from marquee.operators.relational import (
    exclude_rows, filter_blank, filter_mismatch, filter_outside_domain, first_per_key, join_nulls_matching,
    join_with_suffixes,
    left_join_fill, prefer_unless, with_previous,
)
from marquee.plans.catalog import clean_catalog_frame, id_collisions
from marquee.plans.movies import is_date_outlier
from marquee.plans.ratings import RATING_VALUES


def test_keep_first_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "a", "z"), (4, None, "w")], "o long, k string, v string")
    got = sorted(r["o"] for r in first_per_key(df, "k", "o").collect())
    assert got == [1, 2]


def test_join_with_suffixes_null_keys_match(spark):
    left = spark.createDataFrame([("a", "l1"), (None, "l2")], "imdb_id string, title string")
    right = spark.createDataFrame([("a", "r1", 1), ("a", "r2", 2), (None, "r3", 3), ("b", "r4", 4)],
                                  "imdb_id string, title string, id int")
    out = join_with_suffixes(left, right, "imdb_id")
    assert out.columns == ["imdb_id", "title_wiki", "title_kaggle", "id"]
    assert out.count() == 3
    assert join_with_suffixes(left, right, "imdb_id", null_keys_match=False).count() == 2


def test_prefer_unless_sentinel(spark):
    df = spark.createDataFrame([(0, 7), (5, 7), (None, 7), (0, None)], "k int, w int")
    got = [r[0] for r in df.select(prefer_unless(F.col("k"), F.col("w"), 0)).collect()]
    assert got == [7, 5, None, None]


def test_mismatch_nulls_disagree(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "l string, r string")
    assert filter_mismatch(df, "l", "r").count() == 3


def test_exclude_date_outliers_keeps_null(spark):
    df = spark.createDataFrame([(dt.date(1997, 1, 1), dt.date(1960, 1, 1)), (dt.date(1996, 1, 1), dt.date(1960, 1, 1)),
                                (None, dt.date(1960, 1, 1))], "w date, k date")
    assert exclude_rows(df, is_date_outlier(F.col("w"), F.col("k"))).count() == 2


def test_domain_and_blank_filters(spark):
    df = spark.createDataFrame([("False", ""), ("True", " "), ("junk", None), (None, "t")], "adult string, title string")
    assert sorted(r[0] or "" for r in filter_outside_domain(df, "adult", ["True", "False"]).select("adult").collect()) == ["", "junk"]
    assert filter_blank(df, "title").count() == 2


def test_left_join_fill_only_right_columns(spark):
    films = spark.createDataFrame([(1, None), (2, "x")], "kaggle_id long, note string")
    counts = spark.createDataFrame([(1, 5), (9, 3)], "movie_id long, n long")
    out = {r["kaggle_id"]: (r["note"], r["n"]) for r in left_join_fill(films, counts, "kaggle_id", "movie_id").collect()}
    assert out == {1: (None, 5), 2: ("x", 0)}


def test_constant_columns(spark):
    df = spark.createDataFrame([("x", None, "x"), ("x", None, None)], "a string, b string, c string")
    assert sorted((r["column"], r["value"]) for r in constant_columns(df).collect()) == [("a", "x"), ("b", None)]
    assert constant_columns(df.limit(0)).count() == 0


def test_profile_counts(spark):
    df = spark.createDataFrame([("", None), (None, None)], "a string, b string")
    got = {r["column"]: (r["non_null"], r["nulls"]) for r in profile_columns(df).collect()}
    assert got == {"a": (1, 1), "b": (0, 2)}


def test_describe_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = describe_numeric(df, "x").first()
    assert (r["count"], r["p25"], r["p50"], r["p75"], r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    one = describe_numeric(df.limit(1), "x").first()
    assert one["std"] is None


@pytest.mark.parametrize("values", [
    [random.Random(1).gauss(0, 1) * 10 ** (i % 40 - 20) for i in range(5001)], [-1.7e308, 1.7e308, 1.6e308, 0.0, 5e-324, 1e-323], [3.0] * 7, [2.0, 1.0], [float(i) for i in range(3000)],
])
def test_quartiles_of_different_values(spark, values):
    r = describe_numeric(spark.createDataFrame([(v,) for v in values], "x double"), "x").first()
    assert (r["count"], r["min"], r["max"]) == (len(values), min(values), max(values))
    assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)


def test_describe_infinite_and_no_values(spark):
    inf = float("inf")
    r = describe_numeric(spark.createDataFrame([(v,) for v in (-inf, 1.0, 2.0, 3.0, inf)], "x double"), "x").first()
    assert (r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (-inf, 1.0, 2.0, 3.0, inf)
    assert tuple(describe_numeric(spark.createDataFrame([(None,)], "x double"), "x").first()) == (0, *[None] * 7)
    assert describe_numeric(spark.createDataFrame([(v,) for v in (1.0, 2.0, float("nan"))], "x double"), "x").first()["p50"] == 2.0


@pytest.mark.parametrize("block", [1, 3, 100])
def test_row_before_across_blocks(spark, block):
    rows = [("a", i, f"a{i}") for i in (0, 1, 2, 3, 9, 10, 31)] + [("b", 5, "b5"), ("c", 6, None), ("c", 7, "c7")]
    got = {tuple(r) for r in with_previous(spark.createDataFrame(rows, "k string, at long, v string"), "k", "at", "v", block).collect()}
    want = {(*row, *(before[1:] if before and before[0] == row[0] else (None, None))) for before, row in zip([None, *rows], rows)}
    assert got == want


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0.5, 1.0, 5.0, 5.0, 2.75)] + [(None,)], "x double")
    rows = histogram(df, "x", 10).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(1, 11))
    assert sum(r["n"] for r in rows) == 5
    assert rows[-1]["n"] == 2 and rows[0]["n"] == 1
    same = histogram(spark.createDataFrame([(3.0,)], "x double"), "x", 10).orderBy("bin").collect()
    assert same[0]["lower"] == 2.5 and same[-1]["upper"] == 3.5 and sum(r["n"] for r in same) == 1
    assert histogram(df.filter("x is null"), "x").count() == 0


def test_group_and_pivot_counts(spark):
    r = spark.createDataFrame([(None, 1, 4.0), (7, 2, None), (8, 1, 4.0), (9, 1, 7.0)],
                              "user_id long, movie_id long, rating double")
    long = {(x["movie_id"], x["rating"]): x["n"] for x in group_count(r, ["movie_id", "rating"], "user_id").collect()}
    assert long == {(1, 4.0): 1, (1, 7.0): 1}
    wide = pivot_counts(r, "movie_id", "rating", "user_id", RATING_VALUES, "rating_").collect()
    assert len(wide) == 1 and wide[0]["rating_4_0"] == 1 and wide[0]["rating_3_0"] is None


def _catalog_row(**over):
    base = {c: None for c in (
        "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id", "original_language",
        "original_title", "overview", "popularity", "poster_path", "production_companies",
        "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status", "tagline",
        "title", "video", "vote_average", "vote_count")}
    base.update(adult="False", budget="0", id="1", popularity="1.5", release_date="1995-03-15", video="True")
    base.update(over)
    return base


def _catalog(spark, rows):
    cols = list(_catalog_row())
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"`{c}` string" for c in cols))


def test_clean_catalog_types_and_flags(spark):
    rows = [_catalog_row(), _catalog_row(video="true", vote_count="123.0", runtime="x"), _catalog_row(adult="junk", budget="abc")]
    out = clean_catalog_frame(_catalog(spark, rows)).collect()
    assert len(out) == 2
    assert [r["video"] for r in out] == [True, False]
    assert out[1]["vote_count"] == 123 and out[1]["runtime"] is None
    assert out[0]["release_date"] == dt.date(1995, 3, 15)


@pytest.mark.parametrize("bad", [{"budget": "abc"}, {"budget": "1.5"}, {"budget": None}, {"id": "2002-04-19"},
                                 {"popularity": "x"}, {"release_date": "1995-02-30"}])
def test_clean_catalog_fails_on_bad_strict_text(spark, bad):
    with pytest.raises((Py4JJavaError, PySparkException)):
        clean_catalog_frame(_catalog(spark, [_catalog_row(), _catalog_row(**bad)])).collect()


def test_prune_sparse_columns_boundary(spark):
    from marquee.operators.profiling import prune_sparse_columns
    rows = [(i, "x" if i < 2 else None, "y" if i < 1 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "i int, eight_null string, nine_null string")
    assert prune_sparse_columns(df).columns == ["i", "eight_null"]


def test_repeated_rows_and_unmatched(spark):
    from marquee.operators.relational import filter_unmatched, repeated_rows
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    assert [tuple(r) for r in repeated_rows(df).collect()] == [("a", None, 2)]
    t = spark.createDataFrame([("$5 million",), ("¥5",), (None,)], "t string")
    assert [r[0] for r in filter_unmatched(t, "t", [r"\$\s*\d+"]).collect()] == ["¥5"]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    r = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    shuffled = r.repartition(7, "user_id")
    def rows(df):
        return sorted(tuple(x) for x in df.collect())
    assert rows(pivot_counts(r, "movie_id", "rating", "user_id", RATING_VALUES, "rating_")) == \
        rows(pivot_counts(shuffled, "movie_id", "rating", "user_id", RATING_VALUES, "rating_"))
    assert rows(histogram(r, "rating")) == rows(histogram(shuffled, "rating"))
    keyed = r.withColumn("o", F.monotonically_increasing_id()).cache()
    firsts = first_per_key(keyed, "movie_id", "o")
    assert rows(firsts) == rows(first_per_key(keyed.repartition(5), "movie_id", "o"))
    keyed.unpersist()


def test_value_counts_lists_count_whole(spark):
    from marquee.operators.profiling import value_counts
    df = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["b", "a"],), (None,)], "v array<string>")
    got = {(r["value"], r["n"]) for r in value_counts(df, ["v"]).collect()}
    assert got == {('["a","b"]', 2), ('["b","a"]', 1)}
    assert [tuple(r) for r in constant_columns(df.limit(2)).collect()] == [("v", '["a","b"]')]


def _collisions_by_hand(rows):
    groups = {}
    for id_text, imdb, title in rows:
        if id_text is None or not re.fullmatch(r"-?[0-9]+", id_text) or not -2**63 <= int(id_text) < 2**63:
            continue
        groups.setdefault(int(id_text), []).append((id_text, imdb, title))
    out = set()
    for movie_id, g in groups.items():
        imdbs, titles = {r[1] for r in g}, {r[2] for r in g}
        if len(imdbs) > 1 or len(titles) > 1:
            out.add((movie_id, len(g), len({r[0] for r in g}), len(imdbs), len(titles)))
    return out


def test_id_collisions_match_python(spark):
    # Made-up catalog rows for the test.
    rows = [
        ("1", "tt0000001", "A"), ("1", "tt0000001", "A"), ("1", "tt0000001", "A"),  # exact repeats only
        ("2", "tt0000002", "B"), ("2", "tt0000009", "B"),                          # different imdb_id
        ("3", "tt0000003", "C"), ("3", "tt0000003", "C2"),                         # different title
        ("4", "tt0000004", "D"), ("4", None, "D"),                                 # NULL imdb_id is a value
        ("5", "tt0000005", None), ("5", "tt0000005", None),                        # NULL titles agree
        ("07", "tt0000007", "G"), ("7", "tt0000008", "G"),                         # same integer, two texts
        ("x7", "tt0000010", "H"), ("x7", "tt0000011", "I"),                        # not an integer id
        (None, "tt0000012", "J"), (None, "tt0000013", "K"),                        # no id
        ("99999999999999999999", "a", "L"), ("99999999999999999999", "b", "M"),    # beyond 64 bits
        ("-6", "tt0000006", "N"), ("-6", "tt0000006", "N"), ("-6", "tt0000016", "N"),
    ]
    cat = spark.createDataFrame(rows, "id string, imdb_id string, title string")
    got = {tuple(r) for r in id_collisions(cat).select("movie_id", "rows", "id_texts", "imdb_ids", "titles").collect()}
    assert got == _collisions_by_hand(rows)
    assert {g[0] for g in got} == {2, 3, 4, 7, -6}


def _null_safe_pairs_by_hand(left, right):
    return Counter(l + r for l in left for r in right if l[0] == r[0])


@pytest.mark.parametrize("left_nulls", [0, 1, 3])
def test_null_matching_join_matches_nested_loop(spark, left_nulls):
    left = [("a", 1), ("b", 2), ("b", 3)] + [(None, 10 + i) for i in range(left_nulls)]
    right = [("a", "x"), ("a", "y"), ("c", "z")] + [(None, f"n{i % 7}") for i in range(40)]
    ldf = spark.createDataFrame(left, "k string, lv long")
    rdf = spark.createDataFrame(right, "rk string, rv string")
    for bound in (None, max(left_nulls, 1)):
        out = join_nulls_matching(ldf, rdf, "k", "rk", null_salts=bound)
        assert out.columns == ["k", "lv", "rk", "rv"]
        assert Counter(tuple(r) for r in out.collect()) == _null_safe_pairs_by_hand(left, right)


def test_null_matching_join_spreads_null_rows(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, lv long")
    right = spark.createDataFrame([(None, f"r{i}") for i in range(400)] + [("a", "x")], "rk string, rv string")
    # Force a shuffle join and keep its partitions as planned, as on large inputs.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = join_nulls_matching(left, right, "k", "rk")
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in sizes) == 401
    assert max(r["count"] for r in sizes) < 200


def test_null_matching_join_spreads_exact_copies(spark):
    left = spark.createDataFrame([(None, 1)], "k string, lv long")
    right = spark.createDataFrame([(None, "same")] * 400, "rk string, rv string").repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = join_nulls_matching(left, right, "k", "rk")
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in sizes) == 400
    assert max(r["count"] for r in sizes) < 400



def test_null_matching_join_with_unhashable_columns(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, lv long")
    right = spark.createDataFrame([(None, {"x": 1}), (None, {"y": 2}), ("a", {"z": 3}), ("b", {})],
                                  "rk string, m map<string,int>")
    out = join_nulls_matching(left, right, "k", "rk")
    got = Counter((r["k"], r["lv"], r["rk"], tuple(sorted(r["m"].items()))) for r in out.collect())
    assert got == Counter([(None, 1, None, (("x", 1),)), (None, 1, None, (("y", 2),)), ("a", 2, "a", (("z", 3),))])
