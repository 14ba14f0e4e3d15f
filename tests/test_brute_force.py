"""Jobs without reference SQL, checked row by row against plain-Python versions.

The Python versions restate the rules with the ``re`` module (which has
look-ahead) over the collected rows of the small test tables.
"""

import json
import re
from collections import Counter

import pytest

from marquee.plans import infobox, movies, ratings

FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_TWO = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return " ".join(v)
    return None


def _collapse(t):
    return None if t is None else re.sub(r"\$.*[-—–](?![a-z])", "$", t)


def _money(t):
    t = _collapse(t)
    if t is None:
        return None
    m = re.search(f"{FORM_ONE}|{FORM_TWO}", t, flags=re.I)
    if not m:
        return None
    tok = m.group(0)
    one = re.match(r"\$\s*(\d+\.?\d*)\s*([mb])illi?on$", tok, flags=re.I)
    if one:
        return float(one.group(1)) * (10**9 if one.group(2).lower() == "b" else 10**6)
    try:
        return float(re.sub(r"[$,\s]", "", tok))
    except ValueError:
        return None


def _records(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/infobox_records.parquet").select("ord", "record").collect()
    return {r["ord"]: json.loads(r["record"]) for r in rows}


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_normalize_money(spark, data_dir):
    recs = _records(spark, data_dir)
    got = {r["ord"]: (r["box_office"], r["budget"]) for r in infobox.normalize_money(spark, data_dir).collect()}
    want = {o: (_money(_text(d.get("Box office"))), _money(_text(d.get("Budget")))) for o, d in recs.items()}
    assert got == want


def test_collapse_and_coverage(spark, data_dir):
    recs = _records(spark, data_dir)
    got = {r["ord"]: (r["box_office"], r["budget"]) for r in infobox.collapse_money_ranges(spark, data_dir).collect()}
    assert got == {o: (_collapse(_text(d.get("Box office"))), _collapse(_text(d.get("Budget")))) for o, d in recs.items()}
    cov = {r["field"]: r for r in infobox.money_pattern_coverage(spark, data_dir).collect()}
    left = Counter((r["field"], r["text"]) for r in infobox.money_pattern_leftovers(spark, data_dir).collect())
    for field in ("Box office", "Budget"):
        texts = [t for t in (_collapse(_text(d.get(field))) for d in recs.values()) if t is not None]
        one = [bool(re.search(FORM_ONE, t, re.I)) for t in texts]
        two = [bool(re.search(FORM_TWO, t, re.I)) for t in texts]
        row = cov[field]
        assert (row["non_null"], row["form_one"], row["form_two"]) == (len(texts), sum(one), sum(two))
        assert row["neither"] == sum(1 for a, b in zip(one, two) if not a and not b)
        assert sum(n for (f, _), n in left.items() if f == field) == row["neither"]


def _merged(d):
    """The record after the ordered synonym renames, as plain Python."""
    d = dict(d)
    for src, dst in infobox.SYNONYM_RENAMES:
        if src in d:
            d[dst] = d.pop(src)
    return d


def _firsts(recs):
    def is_movie(d):
        return "imdb_link" in d and ("Director" in d or "Directed by" in d) and "No. of episodes" not in d

    def imdb(d):
        link = d.get("imdb_link")
        m = re.search(r"tt[0-9]{7}", link) if isinstance(link, str) else None
        return m.group(0) if m else None

    firsts = {}
    for o in sorted(recs):
        d = recs[o]
        if is_movie(d) and imdb(d) not in firsts:
            firsts[imdb(d)] = (o, d)
    return firsts


def test_prune_sparse_columns(spark, data_dir):
    recs = _records(spark, data_dir)
    firsts = _firsts(recs)
    merged = []
    for _, d in firsts.values():
        alt = {k: d[k] for k in infobox.ALT_TITLE_KEYS if k in d}
        d = {k: v for k, v in d.items() if k not in infobox.ALT_TITLE_KEYS}
        if alt:
            d["alt_titles"] = alt
        merged.append(_merged(d))
    n = len(merged)
    non_null = Counter(k for d in merged for k, v in d.items() if v is not None)
    keys = {k for d in merged for k in d}
    want = {k: (non_null[k], n, (n - non_null[k]) < 0.9 * n) for k in keys}
    want["imdb_id"] = (sum(1 for i in firsts if i is not None), n, (n - sum(1 for i in firsts if i is not None)) < 0.9 * n)
    got = {r["column"]: (r["non_null"], r["rows"], r["kept"]) for r in infobox.prune_sparse_columns(spark, data_dir).collect()}
    assert got == want


def test_reconcile_sources(spark, data_dir):
    recs = _records(spark, data_dir)
    firsts = _firsts(recs)
    norm = [_merged(d) for _, d in firsts.values()]
    n = len(norm)

    def kept(key):
        return (n - sum(1 for d in norm if d.get(key) is not None)) < 0.9 * n

    def minutes(t):
        if t is None:
            return None
        m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", t)
        g = [float(x) if m and x else 0.0 for x in (m.groups() if m else (None, None, None))]
        return g[2] if g[2] != 0 else g[0] * 60 + g[1]

    def num(t):
        try:
            return float(t.strip()) if t is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", t) else None
        except ValueError:
            return None

    cat = spark.read.parquet(f"{data_dir}/film_catalog.parquet").filter("adult = 'False'").collect()
    want = Counter()
    for imdb_id, (o, d) in firsts.items():
        m = _merged(d)
        wiki = {"runtime": minutes(_text(m.get("Running time"))) if kept("Running time") else None,
                "budget": _money(_text(m.get("Budget"))) if kept("Budget") else None,
                "revenue": _money(_text(m.get("Box office"))) if kept("Box office") else None}
        for c in cat:
            if c["imdb_id"] != imdb_id:
                continue
            k = {"runtime": num(c["runtime"]), "budget": float(int(c["budget"])), "revenue": num(c["revenue"])}
            vals, srcs = [], []
            for f in ("runtime", "budget", "revenue"):
                v = wiki[f] if k[f] == 0 else k[f]
                vals.append(v)
                srcs.append("none" if v is None else ("infobox" if k[f] == 0 else "catalog"))
            want[(o, imdb_id, c["id"], *vals, *srcs)] += 1
    got = Counter(tuple(r) for r in movies.reconcile_sources(spark, data_dir).collect())
    assert got == want


def test_approximate_answers_within_bounds(spark, data_dir):
    r = spark.read.parquet(f"{data_dir}/ratings.parquet").collect()
    vals = sorted(x["rating"] for x in r if x["rating"] is not None)
    q = ratings.approx_rating_quantiles(spark, data_dir).first()
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        v = q[name]
        assert v in vals
        assert sum(1 for x in vals if x < v) <= (p + 0.01) * len(vals)
        assert sum(1 for x in vals if x > v) <= (1 - p + 0.01) * len(vals)
    by_film, raters, rows = {}, {}, Counter()
    for x in r:
        rows[x["movie_id"]] += 1
        if x["rating"] is not None:
            by_film.setdefault(x["movie_id"], []).append(x["rating"])
        if x["user_id"] is not None:
            raters.setdefault(x["movie_id"], set()).add(x["user_id"])
    for row in ratings.approx_film_median_rating(spark, data_dir).collect():
        v, film = row["median_approx"], by_film[row["movie_id"]]
        assert row["n"] == len(film) and v in film
        assert sum(1 for x in film if x < v) <= 0.51 * len(film) and sum(1 for x in film if x > v) <= 0.51 * len(film)
    for row in ratings.approx_distinct_raters(spark, data_dir).collect():
        exact = len(raters.get(row["movie_id"], ()))
        assert abs(row["raters_approx"] - exact) <= (1 if exact < 10 else 0.1 * exact)
    total = len(r)
    heavy = {x["movie_id"]: x["n_approx"] for x in ratings.approx_most_rated_films(spark, data_dir).collect()}
    for film, n in rows.items():
        if n >= 0.01 * total:
            assert film in heavy
        if n < 0.009 * total:
            assert film not in heavy
    for film, n in heavy.items():
        assert abs(n - rows[film]) <= 0.001 * total


def test_constant_columns_brute_force(spark, data_dir):
    from marquee.plans import catalog
    cat = spark.read.parquet(f"{data_dir}/film_catalog.parquet")
    kept = [r.asDict() for r in cat.collect() if r["adult"] == "False"]
    want = {}
    for c in cat.columns:
        values = {r[c] for r in kept}
        if kept and len(values) == 1:
            want[c] = next(iter(values))
    got = {r["column"]: r["value"] for r in catalog.constant_columns(spark, data_dir).collect()}
    assert got == want


def test_scatter_points_cover_every_pair(spark, data_dir):
    pairs = movies.reconcile_sources(spark, data_dir).count()
    points = movies.source_comparison_points(spark, data_dir).collect()
    per_plot = Counter()
    for p in points:
        per_plot[p["plot"]] += p["n"]
    assert per_plot["runtime"] == per_plot["budget"] == per_plot["revenue"] == pairs
    assert per_plot["revenue_under_billion"] <= pairs
    assert all(p["x"] is not None and p["y"] is not None for p in points)


def test_parse_coverage_agrees_with_parsers(spark, data_dir):
    texts = infobox.join_list_cells(spark, data_dir).collect()
    money = infobox.normalize_money(spark, data_dir).collect()
    dates = infobox.normalize_dates(spark, data_dir).collect()
    minutes = infobox.normalize_duration(spark, data_dir).collect()
    want = {
        "box_office": (sum(r["box_office"] is not None for r in texts), sum(r["box_office"] is not None for r in money)),
        "budget": (sum(r["budget"] is not None for r in texts), sum(r["budget"] is not None for r in money)),
        "release_date": (sum(r["release_date"] is not None for r in texts),
                         sum(r["release_date"] is not None for r in dates)),
        "running_time": (sum(r["running_time"] is not None for r in texts),
                         sum(r["running_time"] not in (None, 0.0) for r in minutes)),
    }
    got = {r["field"]: (r["texts"], r["parsed"]) for r in infobox.wiki_parse_coverage(spark, data_dir).collect()}
    assert got == want


def test_catalog_csv_round_trip_exact(spark, data_dir):
    from marquee.plans import loads
    src = spark.read.parquet(f"{data_dir}/film_catalog.parquet")
    back = loads.catalog_csv_roundtrip(spark, data_dir)
    assert back.columns == src.columns
    want = Counter(tuple(None if v == "" else v for v in r) for r in src.collect())
    got = Counter(tuple(None if v == "" else v for v in r) for r in back.collect())
    assert got == want


def test_catalog_sql_round_trip_exact(spark, data_dir):
    from marquee.plans import catalog, loads
    back = loads.load_catalog_table(spark, data_dir)
    clean = catalog.clean_catalog(spark, data_dir)
    assert back.columns == clean.columns
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in clean.collect())


def test_movies_missing_values_law(spark, data_dir):
    rows = movies.build_movies(spark, data_dir).count()
    prof = movies.movies_missing_values(spark, data_dir).collect()
    assert len(prof) == 31 and all(r["non_null"] + r["nulls"] == rows for r in prof)


def _maps(df):
    import pyspark.sql.functions as F
    return {r["ord"]: json.loads(r["j"]) if r["j"] is not None else None
            for r in df.select("ord", F.to_json("rec").alias("j")).collect()}


def test_parse_fold_and_merge_match_python(spark, data_dir):
    recs = _records(spark, data_dir)
    assert _maps(infobox.parse_infobox_records(spark, data_dir)) == recs
    folded = {}
    for o, d in recs.items():
        alt = {k: d[k] for k in infobox.ALT_TITLE_KEYS if k in d}
        rest = {k: v for k, v in d.items() if k not in infobox.ALT_TITLE_KEYS}
        if alt:
            rest["alt_titles"] = alt
        folded[o] = rest
    assert _maps(infobox.fold_alt_titles(spark, data_dir)) == folded
    assert _maps(infobox.merge_synonym_keys(spark, data_dir)) == {o: _merged(d) for o, d in recs.items()}


def test_wide_table_has_every_key(spark, data_dir):
    recs = _records(spark, data_dir)
    keys = {k for d in recs.values() for k in d}
    wide = infobox.infobox_to_table(spark, data_dir)
    assert len(wide.columns) == len(keys) + 2 and wide.count() == len(recs)


def test_film_table_agrees_with_reconciliation(spark, data_dir):
    films = movies.build_movies(spark, data_dir)
    rec = movies.reconcile_sources(spark, data_dir)
    got = Counter((r["imdb_id"], r["kaggle_id"], r["runtime"], r["budget"], r["revenue"]) for r in films.collect())
    want = Counter((r["imdb_id"], int(r["catalog_id"]), r["runtime"], r["budget"], r["revenue"]) for r in rec.collect())
    assert got == want
    outliers = movies.date_outlier_rows(spark, data_dir).count()
    assert movies.build_movies_notebook(spark, data_dir).count() == films.count() - outliers


def test_film_table_rating_counts(spark, data_dir):
    with_counts = movies.movies_with_ratings(spark, data_dir)
    counts = {r["movie_id"]: tuple(r)[1:] for r in ratings.film_rating_counts(spark, data_dir).collect()}
    cols = [c for c in with_counts.columns if c.startswith("rating_")]
    assert len(cols) == 10
    for r in with_counts.select("kaggle_id", *cols).collect():
        assert tuple(r)[1:] == counts.get(r["kaggle_id"], (0,) * 10)
