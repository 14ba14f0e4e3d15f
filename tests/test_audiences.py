"""Films that share an audience, against a comparison of all pairs, and revenue estimates on made-up films."""

import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from marquee.plans import audiences
from marquee.plans.audiences import SHARED_AUDIENCES_SQL, shared_audience_films, shared_audiences
from marquee.plans.movies import reconcile_sources
from marquee.plans.revenue import estimate_missing_revenue, estimate_revenue
from marquee.sources import workspace
from tests.compare import assert_same, duck

RATINGS = "user_id long, movie_id long, rating double"


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    films = {film: {user for user in range(120) if draw.random() < (0.9 if user < 3 else 0.1 + film % 7 * 0.12)} for film in range(30)}
    films[40], films[41], films[42] = set(range(200, 220)), set(range(200, 219)), set(films[6])
    rows = [(user, film, draw.choice([0.5, 5.0])) for film, users in films.items() for user in users]
    rows += rows[:200] + [(None, 41, 1.0), (219, 41, None)]
    draw.shuffle(rows)
    want = set()
    for a, of_a in films.items():
        for b, of_b in films.items():
            if a < b and min(len(of_a), len(of_b)) >= 20 and 100 * len(of_a & of_b) >= 30 * len(of_a | of_b):
                want.add((a, b, len(of_a), len(of_b), round(len(of_a & of_b) / len(of_a | of_b), 9)))
    got = [tuple(r) for r in shared_audiences(spark.createDataFrame(rows, RATINGS)).withColumn("overlap_approx", F.round("overlap_approx", 9)).collect()]
    assert len(got) == len(want) > 50 and set(got) == want and (6, 42) in {pair[:2] for pair in got}


def test_writes_audiences_but_no_candidate_pairs(spark, scratch, monkeypatch):
    # Each film has 7 accounts of its half, 6 of its third and 12 of its own. Only films that share both are similar.
    accounts = lambda film: [*range(film % 2 * 7, film % 2 * 7 + 7), *range(20 + film % 3 * 6, 26 + film % 3 * 6), *range(100 * film + 100, 100 * film + 112)]
    rows = [(account, film, 3.0) for film in range(399) for account in accounts(film)]
    folders = [f"{scratch}/{i}" for i in range(20)]
    unused = iter(folders)
    monkeypatch.setattr(workspace, "run_dir", lambda spark, label: next(unused))
    pairs = shared_audiences(spark.createDataFrame(rows, RATINGS)).select("movie_id_a", "movie_id_b").collect()
    assert {tuple(pair) for pair in pairs} == {(a, b) for b in range(399) for a in range(b % 6, b, 6)}
    written = sum(spark.read.parquet(folder).count() for folder in folders if Path(folder).exists())
    assert 0 < written < 3 * len(rows)


def test_large_audiences_are_sent_in_parts(spark, monkeypatch):
    monkeypatch.setattr(audiences, "LONGEST_LIST", 7)
    rows = [(account, film, 3.0) for film in range(4) for account in range(film * 10, film * 10 + 40)]
    got = {(r.movie_id_a, r.movie_id_b): r.overlap_approx for r in shared_audiences(spark.createDataFrame(rows, RATINGS)).collect()}
    assert got == {(0, 1): 0.6, (1, 2): 0.6, (2, 3): 0.6, (0, 2): 20 / 60, (1, 3): 20 / 60}


def test_shared_audiences_equal_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(shared_audience_films(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), SHARED_AUDIENCES_SQL)


CATALOG = "adult string, id string, imdb_id string, runtime string, budget string, revenue string, vote_count string, popularity string, vote_average string, release_date string"


def made_up_films(spark, films):
    """Infoboxes without numbers, and catalog rows with the given budgets and revenues."""
    records = [(i, json.dumps({"Director": "A", "imdb_link": f"https://example.org/tt{i:07d}/"})) for i in range(len(films))]
    catalog = [("False", str(i), f"tt{i:07d}", str(80 + i % 50), str(budget), revenue, str(i * 37 % 101), "1.5", None, f"{1950 + i % 60}-01-01") for i, (budget, revenue) in enumerate(films)]
    return spark.createDataFrame(records, "ord long, record string").withColumn("scraped_at", F.current_timestamp()), spark.createDataFrame(catalog, CATALOG)


def test_learns_that_revenue_is_three_times_the_budget(spark):
    known = [(500_000 * i, str(1_500_000.0 * i)) for i in range(2, 201)] + [(100_000_000, "300000000.0")]
    unknown = [(1_000_000 * i, revenue) for i in range(1, 101) for revenue in ("0.0", None)] + [(0, "0.0")]
    got = estimate_revenue(*made_up_films(spark, known + unknown)).collect()
    assert len(got) == len(unknown)
    near = [abs(r.revenue_estimated / (3 * r.budget) - 1) <= 0.2 for r in got if r.budget]
    assert sum(near) >= 0.9 * len(near)
    assert all(0 < r.revenue_estimated < float("inf") for r in got)


def test_one_or_no_known_revenue(spark):
    assert [r.revenue_estimated for r in estimate_revenue(*made_up_films(spark, [(5, "0.0"), (0, None)])).collect()] == [None, None]
    one = estimate_revenue(*made_up_films(spark, [(5, "1000.0"), (0, None)])).collect()
    assert len(one) == 1 and one[0].revenue_estimated > 0


def test_estimates_every_film_without_revenue(spark, data_root):
    for folder in ("sf0.01", "odd"):
        films = reconcile_sources(spark, f"{data_root}/{folder}").filter("revenue IS NULL OR revenue = 0")
        got = estimate_missing_revenue(spark, f"{data_root}/{folder}")
        key = ("ord", "imdb_id", "catalog_id", "budget")
        assert sorted(map(str, got.select(*key).collect())) == sorted(map(str, films.select(*key).collect()))
        assert got.filter("revenue_estimated > 0 AND revenue_estimated < double('Infinity')").count() == got.count() > 0
