"""Scraped infobox records: screening, key normalisation, parsing and profiling.

A raw row is ``(ord, scraped_at, record)`` where ``record`` is JSON object text.
Records are parsed to ``MAP<STRING, VARIANT>`` so exact key text and JSON nulls
survive until keys are normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import date_token, token_to_date
from marquee.functions.duration import parse_duration
from marquee.functions.json_cells import (
    cell_array, cell_text, compact_json, json_kind, present_value, string_value, value_of,
)
from marquee.functions.money import MONEY_FORM_ONE, MONEY_FORM_TWO, money_token, token_to_amount
from marquee.functions.text import SPACE, collapse_ranges, contains_match, strip_footnotes
from marquee.operators.profiling import pattern_coverage
from marquee.operators.records import (
    apply_renames, fold_keys, key_counts, key_filter, records_to_table, with_normalised_keys, with_record,
)
from marquee.operators.relational import first_per_key, take_slices, with_previous
from marquee.sources.tables import read_table

# The twenty alternate-title keys folded into one nested object.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
)
ALT_TITLES = "alt_titles"

# The nineteen synonym renames, applied in this order; each overwrites its target.
SYNONYM_RENAMES = (
    ("Adaptation by", "Writer(s)"),
    ("Country of origin", "Country"),
    ("Directed by", "Director"),
    ("Distributed by", "Distributor"),
    ("Edited by", "Editor(s)"),
    ("Length", "Running time"),
    ("Original release", "Release date"),
    ("Music by", "Composer(s)"),
    ("Produced by", "Producer(s)"),
    ("Producer", "Producer(s)"),
    ("Productioncompanies ", "Production company(s)"),
    ("Productioncompany ", "Production company(s)"),
    ("Released", "Release Date"),
    ("Release Date", "Release date"),
    ("Screen story by", "Writer(s)"),
    ("Screenplay by", "Writer(s)"),
    ("Story by", "Writer(s)"),
    ("Theme music composer", "Composer(s)"),
    ("Written by", "Writer(s)"),
)

# Screening keys: a film has a database link and a director, and no episode count.
LINK_KEY = "imdb_link"
DIRECTOR_KEYS = ("Director", "Directed by")
EPISODES_KEY = "No. of episodes"
# A film-database id: "tt" and seven digits.
IMDB_ID = r"tt[0-9]{7}"

# The free-text fields and the output column each one feeds.
MONEY_FIELDS = (("Box office", "box_office"), ("Budget", "budget"))
DATE_FIELD = ("Release date", "release_date")
DURATION_FIELD = ("Running time", "running_time")
PARSED_FIELDS = MONEY_FIELDS + (DATE_FIELD, DURATION_FIELD)

STARTS_AS_MINUTES = rf"^\d*{SPACE}*m"

# Record keys that name people, and their role.
CREDIT_ROLES = (
    ("Director", "director"), ("Producer(s)", "producers"), ("Writer(s)", "writers"), ("Composer(s)", "composers"),
    ("Editor(s)", "editors"), ("Cinematography", "cinematography"), ("Starring", "starring"),
)

# Share of missing values at or above which a column is pruned.
MAX_NULL_SHARE = 0.9
# Scrapes of one film that a task may have to sort to compare each with the one before.
HISTORY_BLOCK = 4096


def infobox_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "infobox_records")


def parse_records(raw: DataFrame) -> DataFrame:
    """``(ord, scraped_at, rec)``: the JSON text as an exact key-to-variant map."""
    return with_record(raw, "record", "rec", ["ord", "scraped_at"])


def is_movie(rec: Column) -> Column:
    return key_filter(rec, any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,), none_of=(EPISODES_KEY,))


def imdb_link(rec: Column) -> Column:
    return string_value(value_of(rec, LINK_KEY))


def imdb_id(rec: Column) -> Column:
    """Leftmost ``tt`` + seven digits in the link when it is a JSON string."""
    return F.regexp_substr(imdb_link(rec), F.lit(IMDB_ID))


def normalise_keys(rec: Column) -> Column:
    """Fold alternate titles, then apply the synonym renames (for a column reference)."""
    return apply_renames(fold_keys(rec, ALT_TITLE_KEYS, ALT_TITLES), SYNONYM_RENAMES)


def movie_records(raw: DataFrame) -> DataFrame:
    """Movie rows ``(ord, scraped_at, record, imdb_id)``; the raw text is kept."""
    parsed = with_record(raw, "record", "rec", ["ord", "scraped_at", "record"])
    return (parsed.filter(is_movie(F.col("rec")))
            .select("ord", "scraped_at", "record", imdb_id(F.col("rec")).alias("imdb_id")))


def first_movie_records(raw: DataFrame) -> DataFrame:
    """The lowest-``ord`` movie record per film-database id (NULL ids form one group)."""
    return first_per_key(movie_records(raw), "imdb_id", "ord").select("ord", "imdb_id", "scraped_at", "record")


def normalised_movies(raw: DataFrame) -> DataFrame:
    """De-duplicated movie records with normalised keys: ``(ord, imdb_id, rec)``."""
    firsts = with_record(first_movie_records(raw), "record", "rec", ["ord", "imdb_id"])
    return with_normalised_keys(firsts, "rec", ALT_TITLE_KEYS, ALT_TITLES, SYNONYM_RENAMES)


def field_text(rec: Column, key: str) -> Column:
    return cell_text(value_of(rec, key))


def person_names(v: Column) -> Column:
    """The non-empty texts of a string or a list, without surrounding white space; other kinds are left out."""
    texts = F.transform(F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v)), string_value)
    trimmed = F.transform(texts, lambda t: F.regexp_replace(t, rf"^{SPACE}+|{SPACE}+\z", ""))
    return F.filter(trimmed, lambda t: t != "")


def with_texts(df: DataFrame, fields, rec: str = "rec", keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` plus the single text of each ``(key, name)`` field."""
    keep = [c for c in df.columns if c != rec] if keep is None else keep
    return df.select(*keep, *[field_text(F.col(rec), key).alias(name) for key, name in fields])


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns])


def with_money(df: DataFrame, names, collapse: bool = True, strip_footnotes_in=()) -> DataFrame:
    """Replace text columns by dollar amounts; token search and conversion are two projections."""
    def text(n: str) -> Column:
        t = F.col(n)
        if n in strip_footnotes_in:
            t = strip_footnotes(t)
        return collapse_ranges(t) if collapse else t

    tokens = _replace(df, {n: money_token(text(n)) for n in names})
    return _replace(tokens, {n: token_to_amount(F.col(n)) for n in names})


def with_dates(df: DataFrame, names) -> DataFrame:
    """Replace text columns by the first date they hold."""
    tokens = _replace(df, {n: date_token(F.col(n)) for n in names})
    return _replace(tokens, {n: token_to_date(F.col(n)) for n in names})


def with_durations(df: DataFrame, names) -> DataFrame:
    return _replace(df, {n: parse_duration(F.col(n)) for n in names})


def kept_flags(raw: DataFrame, keys: list[str]) -> dict[str, Column]:
    """Per key, whether it survives sparse-column pruning, as literal Columns.

    A key is kept when fewer than 90% of the first movie records per film lack
    a value for it.  Each record is reduced to one integer, a bit per key, before
    the first per film is chosen, so no record text is shuffled.  The driver
    gets one count per key; as literals the flags let the optimizer drop the work
    for pruned columns altogether.
    """
    wanted = F.array(*[F.lit(k) for k in keys])
    movies = with_record(raw, "record", "rec", ["ord"]).filter(is_movie(F.col("rec"))).select("ord", imdb_id(F.col("rec")).alias("imdb_id"), "rec")
    normalised = with_normalised_keys(movies, "rec", ALT_TITLE_KEYS, ALT_TITLES, SYNONYM_RENAMES)
    filled = F.map_keys(F.map_filter("rec", lambda k, v: F.array_contains(wanted, k) & v.isNotNull() & ~F.is_variant_null(v)))
    bit = lambda key: F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.array_position(wanted, key) - 1).cast("int"))
    bits = F.aggregate(filled, F.lit(0).cast("bigint"), lambda total, key: total.bitwiseOR(bit(key)))
    firsts = first_per_key(normalised.select("ord", "imdb_id", bits.alias("filled")), "imdb_id", "ord")
    counts = firsts.agg(F.count(F.lit(1)), *[F.count_if(F.col("filled").bitwiseAND(F.lit(1 << i)) != 0) for i in range(len(keys))]).first()
    return {k: F.lit((counts[0] - n) < MAX_NULL_SHARE * counts[0]) for k, n in zip(keys, counts[1:])}


# ----------------------------------------------------------------------------
# Jobs
# ----------------------------------------------------------------------------

def parse_infobox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's JSON text as an exact key-to-value map."""
    return parse_records(infobox_table(spark, data_dir))


def infobox_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide table with one VARIANT column per key seen in any record."""
    parsed = parse_records(infobox_table(spark, data_dir))
    return records_to_table(parsed, "rec", keep=("ord", "scraped_at"))


def filter_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records describing films: a link and a director key, no episode count."""
    parsed = with_record(infobox_table(spark, data_dir), "record", "rec", ["ord", "scraped_at", "record"])
    return parsed.filter(is_movie(F.col("rec"))).select("ord", "scraped_at", "record")


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate-title keys moved into one nested ``alt_titles`` object."""
    parsed = parse_records(infobox_table(spark, data_dir))
    return parsed.select("ord", fold_keys(F.col("rec"), ALT_TITLE_KEYS, ALT_TITLES).alias("rec"))


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonymous keys merged by the ordered renames."""
    parsed = parse_records(infobox_table(spark, data_dir))
    return parsed.select("ord", apply_renames(F.col("rec"), SYNONYM_RENAMES).alias("rec"))


def infobox_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct key with the number of records holding it."""
    parsed = parse_records(infobox_table(spark, data_dir))
    return key_counts(parsed, "rec")


def extract_imdb_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film-database link (when a string) and the id found in it."""
    parsed = parse_records(infobox_table(spark, data_dir))
    rec = F.col("rec")
    return parsed.select("ord", imdb_link(rec).alias("imdb_link"), imdb_id(rec).alias("imdb_id"))


def dedupe_infobox_by_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first movie record, in scrape order, per film-database id."""
    return first_movie_records(infobox_table(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before screening, movie records, and distinct film ids (NULL counted once)."""
    parsed = with_record(infobox_table(spark, data_dir), "record", "rec", [])
    rec = F.col("rec")
    flagged = parsed.select(is_movie(rec).alias("movie"), imdb_id(rec).alias("imdb_id"))
    movie = F.col("movie")
    one = flagged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(movie).alias("movies"),
        (F.count_distinct(F.when(movie, F.col("imdb_id")))
         + F.coalesce(F.max(F.when(movie & F.col("imdb_id").isNull(), 1)), F.lit(0))).alias("deduplicated"),
    )
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for s in ("raw", "movies", "deduplicated")
    ])).alias("r")).select("r.*")


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the de-duplicated, normalised records: non-null count and whether it is kept."""
    norm = normalised_movies(infobox_table(spark, data_dir))
    rows = norm.select(F.count(F.lit(1))).scalar()
    entries = norm.select(F.explode("rec").alias("column", "value"))
    per_key = entries.groupBy("column").agg(F.count_if(present_value(F.col("value"))).alias("non_null"))
    id_row = norm.agg(F.count("imdb_id").alias("non_null")).select(F.lit("imdb_id").alias("column"), "non_null")
    out = per_key.unionByName(id_row).withColumn("rows", rows)
    return out.withColumn("kept", (F.col("rows") - F.col("non_null")) < F.lit(MAX_NULL_SHARE) * F.col("rows"))


def infobox_record_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five, last five and positions 3600-3604 in scrape order."""
    raw = infobox_table(spark, data_dir).select("ord", "record")
    out = take_slices(raw, "ord", {"head": (0, 5), "middle": (3600, 5)}, tail=5)
    return out.select("slice", F.col("position").cast("bigint"), "ord", "record")


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each whole Language value (a list counts as one value) per film."""
    firsts = with_record(first_movie_records(infobox_table(spark, data_dir)), "record", "rec", [])
    value = compact_json(value_of(F.col("rec"), "Language"))
    return (firsts.select(value.alias("value")).filter(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")))


def _text_fields(raw: DataFrame, fields) -> DataFrame:
    return with_texts(with_record(raw, "record", "rec", ["ord"]), fields)


def join_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, date and running-time values as single texts (lists joined by spaces)."""
    return _text_fields(infobox_table(spark, data_dir), PARSED_FIELDS)


def collapse_money_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office and budget text with ranges reduced to their upper end."""
    texts = _text_fields(infobox_table(spark, data_dir), MONEY_FIELDS)
    return texts.select("ord", *[collapse_ranges(F.col(n)).alias(n) for _, n in MONEY_FIELDS])


def strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget text without footnote marks."""
    texts = _text_fields(infobox_table(spark, data_dir), (("Budget", "budget"),))
    return texts.select("ord", strip_footnotes(F.col("budget")).alias("budget"))


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office and budget as dollar amounts."""
    texts = _text_fields(infobox_table(spark, data_dir), MONEY_FIELDS)
    return with_money(texts, [n for _, n in MONEY_FIELDS])


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first release date in the free text."""
    texts = _text_fields(infobox_table(spark, data_dir), (DATE_FIELD,))
    return with_dates(texts, ["release_date"])


def normalize_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time in minutes."""
    texts = _text_fields(infobox_table(spark, data_dir), (DURATION_FIELD,))
    return with_durations(texts, ["running_time"])


def non_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text fields holding something other than a string or JSON null."""
    parsed = with_record(infobox_table(spark, data_dir), "record", "rec", ["ord"])
    rec = F.col("rec")
    cells = F.array(*[F.struct(F.lit(key).alias("field"), json_kind(value_of(rec, key)).alias("value_kind"))
                      for key, _ in PARSED_FIELDS])
    return (parsed.select("ord", F.explode(cells).alias("c")).select("ord", "c.*")
            .filter(F.col("value_kind").isNotNull() & ~F.col("value_kind").isin("string", "null")))


def _collapsed_money_long(raw: DataFrame) -> DataFrame:
    texts = _text_fields(raw, MONEY_FIELDS)
    cells = F.array(*[F.struct(F.lit(key).alias("field"), collapse_ranges(F.col(name)).alias("text"))
                      for key, name in MONEY_FIELDS])
    return texts.select("ord", F.explode(cells).alias("c")).select("ord", "c.*")


def money_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per money field: texts, matches of each money form, and texts matching neither (one pass)."""
    long = _collapsed_money_long(infobox_table(spark, data_dir))
    t = F.col("text")
    one, two = t.rlike("(?i)" + MONEY_FORM_ONE), t.rlike("(?i)" + MONEY_FORM_TWO)
    return long.groupBy("field").agg(
        F.count(t).alias("non_null"), F.count_if(one).alias("form_one"), F.count_if(two).alias("form_two"),
        F.count_if(t.isNotNull() & ~one & ~two).alias("neither"))


def money_pattern_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money texts that match neither form, for refining the parser."""
    long = _collapsed_money_long(infobox_table(spark, data_dir))
    t = F.col("text")
    return long.filter(t.isNotNull() & ~t.rlike("(?i)" + MONEY_FORM_ONE) & ~t.rlike("(?i)" + MONEY_FORM_TWO))


def duration_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that are plain minutes, that start with a number then m, and the rest."""
    texts = _text_fields(infobox_table(spark, data_dir), (DURATION_FIELD,))
    cov = pattern_coverage(texts, "running_time", {"minutes_only": rf"^\d*{SPACE}*minutes$", "starts_with_m": STARTS_AS_MINUTES})
    return cov.select("non_null", "minutes_only", "starts_with_m",
                      (F.col("non_null") - F.col("starts_with_m")).alias("leftovers"))


def duration_pattern_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that don't start as plain minutes, for refining the parser."""
    texts = _text_fields(infobox_table(spark, data_dir), (DURATION_FIELD,)).select("ord", F.col("running_time").alias("text"))
    return texts.filter(~contains_match(F.col("text"), STARTS_AS_MINUTES, ignore_case=True))


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film, role and person, from crew and cast fields that hold a name or a list of names."""
    films = normalised_movies(infobox_table(spark, data_dir))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), person_names(value_of(F.col("rec"), key)).alias("names"))
                      for key, role in CREDIT_ROLES])
    by_role = films.select("ord", "imdb_id", F.inline(roles))
    return (by_role.select("ord", "imdb_id", "role", F.posexplode("names").alias("at", "name"))
            .select("ord", "imdb_id", "role", (F.col("at") + 1).alias("place"), "name"))


def infobox_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that changed each time a film's page was scraped again.

    Keep-first de-duplication discards later edits; this lists them.  Records
    of one film are compared in scrape order, each with the one before it.  The
    scrapes of a film are compared block by block, so no task holds them all.
    """
    parsed = parse_records(infobox_table(spark, data_dir))
    rec = F.col("rec")
    films = (parsed.filter(is_movie(rec))
             .select("ord", imdb_id(rec).alias("imdb_id"),
                     F.transform_values(rec, lambda k, v: F.coalesce(F.to_json(v), F.lit("null"))).alias("cells"))
             .filter(F.col("imdb_id").isNotNull()))
    pairs = with_previous(films, "imdb_id", "ord", "cells", HISTORY_BLOCK).filter(F.col("previous_ord").isNotNull())
    keys = F.array_union(F.map_keys("previous"), F.map_keys("cells"))
    cells = pairs.select("*", F.explode(keys).alias("key")).select(
        "ord", "previous_ord", "imdb_id", "key",
        F.element_at("previous", F.col("key")).alias("old_value"), F.element_at("cells", F.col("key")).alias("new_value"))
    old, new = F.col("old_value"), F.col("new_value")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return (cells.filter(~old.eqNullSafe(new))
            .select("ord", "previous_ord", "imdb_id", "key", change.alias("change"), "old_value", "new_value"))


def wiki_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per free-text field: texts present, texts parsed to a value, and the rest."""
    texts = _text_fields(infobox_table(spark, data_dir), PARSED_FIELDS)
    names = [n for _, n in PARSED_FIELDS]
    flagged = texts.select(*[F.col(n).alias(n) for n in names],
                           *[F.col(n).isNotNull().alias(f"has_{n}") for n in names])
    parsed = with_durations(with_dates(with_money(flagged, ["box_office", "budget"]), ["release_date"]),
                            ["running_time"])
    ok = {n: F.col(n).isNotNull() for n in names}
    ok["running_time"] = ok["running_time"] & (F.col("running_time") != 0)
    cells = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"has_{n}").alias("has_text"), ok[n].alias("parsed"))
                      for n in names])
    long = parsed.select(F.explode(cells).alias("c")).select("c.*")
    return (long.groupBy("field")
            .agg(F.count_if("has_text").alias("texts"), F.count_if("parsed").alias("parsed"))
            .withColumn("unparsed", F.col("texts") - F.col("parsed")))


# Keys of the normalised record that the film table uses, and their output names.
PASS_THROUGH_LISTS = (
    ("Country", "country"), ("Distributor", "distributor"), ("Producer(s)", "producers"),
    ("Director", "director"), ("Starring", "starring"), ("Cinematography", "cinematography"),
    ("Editor(s)", "editors"), ("Writer(s)", "writers"), ("Composer(s)", "composers"), ("Based on", "based_on"),
)
WIKI_TEXT_KEYS = (("url", "url"), ("imdb_link", "imdb_link"), ("title", "title"))
WIKI_LIST_KEYS = (("Language", "Language"), ("Production company(s)", "Production company(s)")) + tuple(
    (k, k) for k, _ in PASS_THROUGH_LISTS)


def clean_wiki_frame(raw: DataFrame, strip_budget_footnotes: bool = False) -> DataFrame:
    """Typed, de-duplicated film rows from raw infobox records.

    Screen, fold and merge keys, keep the first record per id, prune sparse
    columns, then parse money, dates and running times.  The schema is fixed:
    a pruned column stays, holding only NULL, so later steps never break.
    """
    norm = normalised_movies(raw)
    rec = F.col("rec")
    used = [k for k, _ in WIKI_TEXT_KEYS + WIKI_LIST_KEYS] + [k for k, _ in PARSED_FIELDS]
    kept = kept_flags(raw, used)
    cells = norm.select(
        "ord", "imdb_id",
        *[string_value(value_of(rec, k)).alias(n) for k, n in WIKI_TEXT_KEYS],
        *[cell_array(value_of(rec, k)).alias(n) for k, n in WIKI_LIST_KEYS],
        *[field_text(rec, k).alias(n) for k, n in PARSED_FIELDS],
    )
    parsed = with_durations(
        with_dates(with_money(cells, ["box_office", "budget"],
                              strip_footnotes_in=("budget",) if strip_budget_footnotes else ()),
                   ["release_date"]),
        ["running_time"])
    by_name = {n: k for k, n in WIKI_TEXT_KEYS + WIKI_LIST_KEYS + PARSED_FIELDS}
    return parsed.select(*[
        (F.when(kept[by_name[c]], F.col(f"`{c}`")) if c in by_name else F.col(c)).alias(c) for c in parsed.columns
    ])


def clean_wiki_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per film from the raw infobox records."""
    return clean_wiki_frame(infobox_table(spark, data_dir))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return
# ----------------------------------------------------------------------------

def _sql_key(key: str) -> str:
    return "'$.\"" + key.replace("'", "''") + "\"'"


def _sql_has(key: str) -> str:
    return f"list_contains(json_keys(record), '{key}')"


def _sql_text(key: str) -> str:
    """The single text of a string-or-list cell, as a SQL expression over ``record``."""
    k = _sql_key(key)
    items = f"json_extract(record, '$.\"{key}\"[*]')"
    return (f"(CASE json_type(record, {k}) WHEN 'VARCHAR' THEN json_extract_string(record, {k}) "
            f"WHEN 'ARRAY' THEN CASE WHEN len(list_filter({items}, lambda x: json_type(x) <> 'VARCHAR')) = 0 "
            f"THEN array_to_string(list_transform({items}, lambda x: x ->> '$'), ' ') END END)")


_SQL_MOVIE = (f"({_sql_has(LINK_KEY)} AND ({_sql_has('Director')} OR {_sql_has('Directed by')}) "
              f"AND NOT {_sql_has(EPISODES_KEY)})")
_SQL_LINK = f"(CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(record, '$.imdb_link') END)"
_SQL_IMDB_ID = f"nullif(regexp_extract({_SQL_LINK}, 'tt[0-9]{{7}}'), '')"

_SQL_MONTHS = "(?:" + "|".join(
    ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
     "November", "December")) + ")"


def _sql_date(text: str) -> str:
    """The first free-text date in ``text`` as a SQL DATE expression."""
    one = _SQL_MONTHS + r"\s[123]\d,\s\d{4}"
    two = r"\d{4}.[01]\d.[123]\d"
    three = _SQL_MONTHS + r"\s\d{4}"
    token = f"nullif(regexp_extract({text}, '(?s){one}|{two}|{three}|\\d{{4}}'), '')"
    convert = (
        f"CASE WHEN regexp_full_match(t, '{one}') THEN CAST(try_strptime(t, '%B %d, %Y') AS DATE) "
        f"WHEN regexp_full_match(t, '(?s){two}') AND substr(t, 1, 4) <> '0000' "
        f"THEN try_cast(substr(t, 1, 4) || '-' || substr(t, 6, 2) || '-' || substr(t, 9, 2) AS DATE) "
        f"WHEN regexp_full_match(t, '{three}') AND right(t, 4) <> '0000' THEN CAST(try_strptime(t, '%B %Y') AS DATE) "
        f"WHEN regexp_full_match(t, '\\d{{4}}') AND t <> '0000' THEN try_cast(t || '-01-01' AS DATE) END")
    return f"(list_transform([{token}], lambda t: {convert})[1])"


_SQL_DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def _sql_duration(text: str) -> str:
    g = [f"coalesce(try_cast(nullif(regexp_extract({text}, '{_SQL_DURATION_PATTERN}', {i}), '') AS DOUBLE), 0)"
         for i in (1, 2, 3)]
    return f"(CASE WHEN {text} IS NULL THEN NULL WHEN {g[2]} <> 0 THEN {g[2]} ELSE {g[0]} * 60 + {g[1]} END)"


MOVIE_RECORDS_SQL = f"SELECT ord, scraped_at, record FROM infobox_records WHERE {_SQL_MOVIE}"

IMDB_IDS_SQL = f"SELECT ord, {_SQL_LINK} AS imdb_link, {_SQL_IMDB_ID} AS imdb_id FROM infobox_records"

FIRST_MOVIE_RECORDS_SQL = f"""
SELECT ord, imdb_id, scraped_at, record FROM (
    SELECT ord, scraped_at, record, {_SQL_IMDB_ID} AS imdb_id FROM infobox_records WHERE {_SQL_MOVIE})
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY ord) = 1
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH m AS (SELECT {_SQL_IMDB_ID} AS imdb_id FROM infobox_records WHERE {_SQL_MOVIE})
SELECT 'raw' AS stage, (SELECT count(*) FROM infobox_records) AS rows
UNION ALL SELECT 'movies', (SELECT count(*) FROM m)
UNION ALL SELECT 'deduplicated', (SELECT count(DISTINCT imdb_id) + max(CASE WHEN imdb_id IS NULL THEN 1 ELSE 0 END) FROM m)
"""

KEY_CATALOG_SQL = """
SELECT key, count(*) AS records FROM (SELECT unnest(json_keys(record)) AS key FROM infobox_records) GROUP BY key
"""

LIST_CELL_TEXTS_SQL = "SELECT ord, " + ", ".join(
    f"{_sql_text(key)} AS {name}" for key, name in PARSED_FIELDS) + " FROM infobox_records"

BUDGET_WITHOUT_FOOTNOTES_SQL = (
    f"SELECT ord, regexp_replace({_sql_text('Budget')}, '\\[[0-9]+\\]\\s*', '', 'g') AS budget FROM infobox_records")

RELEASE_DATES_SQL = f"SELECT ord, {_sql_date(_sql_text('Release date'))} AS release_date FROM infobox_records"

RUNNING_MINUTES_SQL = f"SELECT ord, {_sql_duration(_sql_text('Running time'))} AS running_time FROM infobox_records"

DURATION_PATTERN_COVERAGE_SQL = f"""
WITH t AS (SELECT {_sql_text('Running time')} AS text FROM infobox_records)
SELECT count(text) AS non_null,
       count_if(regexp_matches(text, '(?i)^\\d*\\s*minutes$')) AS minutes_only,
       count_if(regexp_matches(text, '(?i)^\\d*\\s*m')) AS starts_with_m,
       count(text) - count_if(regexp_matches(text, '(?i)^\\d*\\s*m')) AS leftovers
FROM t
"""

NON_TEXT_CELLS_SQL = " UNION ALL ".join(
    f"SELECT ord, '{key}' AS field, CASE json_type(record, {_sql_key(key)}) WHEN 'ARRAY' THEN 'array' "
    f"WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_kind "
    f"FROM infobox_records WHERE json_type(record, {_sql_key(key)}) NOT IN ('VARCHAR', 'NULL')"
    for key, _ in PARSED_FIELDS)

LANGUAGE_VALUE_COUNTS_SQL = f"""
SELECT CAST(json_extract(record, '$.Language') AS VARCHAR) AS value, count(*) AS n
FROM ({FIRST_MOVIE_RECORDS_SQL})
WHERE json_type(record, '$.Language') IS NOT NULL AND json_type(record, '$.Language') <> 'NULL'
GROUP BY 1
"""

RECORD_SLICES_SQL = """
WITH p AS (SELECT ord, record, row_number() OVER (ORDER BY ord) - 1 AS position, count(*) OVER () AS total
           FROM infobox_records)
SELECT 'head' AS slice, position, ord, record FROM p WHERE position < 5
UNION ALL SELECT 'middle', position, ord, record FROM p WHERE position BETWEEN 3600 AND 3604
UNION ALL SELECT 'tail', position, ord, record FROM p WHERE position >= total - 5
"""
