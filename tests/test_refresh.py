"""Refreshing the stored film table against building it anew."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from marquee.plans.movies import reconcile_sources
from marquee.plans.refresh import StoredMovies, refresh_movies

RECORDS = "ord long, record string, scraped_at timestamp"
CATALOG = "adult string, id string, imdb_id string, runtime string, budget string, revenue string"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def files(folder: str) -> dict[str, float]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_equals_a_full_build(spark, data_root, scratch):
    for size in ("sf0.01", "odd"):
        data, folder = f"{data_root}/{size}", f"{scratch}/{size}"
        first = refresh_movies(spark, data, folder)
        changes = {r["change"]: r["count"] for r in first.groupBy("change").count().collect()}
        assert rows(first.drop("change")) == rows(reconcile_sources(spark, data))
        assert changes["unchanged"] and changes["inserted"]
        before = files(folder)
        again = refresh_movies(spark, data, folder)
        assert {r[0] for r in again.select("change").distinct().collect()} == {"unchanged"}
        assert rows(again.drop("change")) == rows(reconcile_sources(spark, data)) and files(folder) == before


def record(number: int | None, minutes: int | None) -> str:
    link = None if number is None else f"https://example.org/tt{number:07d}/"
    return json.dumps({"imdb_link": link, "Director": "A", "url": "u"} | ({} if minutes is None else {"Running time": f"{minutes} minutes"}))


def test_changes_and_untouched_partitions(spark, scratch):
    catalog = spark.createDataFrame([("False", str(i), f"tt{i:07d}", "0", "5", None) for i in range(40)] + [("False", f"n{i}", None, "0", "5", None) for i in range(3)], CATALOG)

    def scraped(*records):
        return spark.createDataFrame([(ord, text, None) for ord, text in records], RECORDS)

    movies = StoredMovies(spark, scratch, parts=16)
    movies.create(scraped(*[(10 + i, record(i, 90)) for i in range(30)]), catalog)
    before = files(f"{scratch}/movies")
    result = movies.refresh(scraped((5, record(3, 95)), (60, record(4, 99)), (6, record(5, 90)), (70, record(35, 80)), (71, record(99, 80))), catalog)
    changed = {(r.catalog_id, r.ord, r.runtime, r.change) for r in result.filter("change <> 'unchanged'").collect()}
    assert changed == {("3", 5, 95.0, "updated"), ("5", 6, 90.0, "updated"), ("35", 70, 80.0, "inserted")}
    assert result.count() == 31 and 0 < len(files(f"{scratch}/movies").items() & before.items()) < len(before)

    # A first film without an id pairs with every catalog row without one.
    result = movies.refresh(scraped((80, record(None, 70)), (81, "no record")), catalog)
    assert {(r.catalog_id, r.change) for r in result.filter(F.col("imdb_id").isNull()).collect()} == {(f"n{i}", "inserted") for i in range(3)}

    # So many films without a running time that the column no longer counts.
    result = movies.refresh(scraped(*[(100 + i, record(1000 + i, None)) for i in range(600)]), catalog)
    assert {(r.runtime, r.change) for r in result.collect()} == {(None, "updated")}
