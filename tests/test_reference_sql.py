"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from marquee.plans import catalog, infobox, movies, ratings
from tests.compare import assert_same, duck

CASES = {
    "adult_outside_domain": (catalog.adult_outside_domain, catalog.ADULT_OUTSIDE_DOMAIN_SQL),
    "blank_catalog_titles": (catalog.blank_catalog_titles, catalog.BLANK_CATALOG_TITLES_SQL),
    "catalog_value_counts": (catalog.catalog_value_counts, catalog.CATALOG_VALUE_COUNTS_SQL),
    "profile_catalog_columns": (catalog.profile_catalog_columns, catalog.CATALOG_COLUMN_PROFILE_SQL),
    "catalog_type_violations": (catalog.catalog_type_violations, catalog.CATALOG_TYPE_VIOLATIONS_SQL),
    "catalog_lenient_numbers": (catalog.catalog_lenient_numbers, catalog.CATALOG_LENIENT_NUMBERS_SQL),
    "clean_catalog": (catalog.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    "catalog_repeated_rows": (catalog.catalog_repeated_rows, catalog.CATALOG_REPEATED_ROWS_SQL),
    "catalog_id_collisions": (catalog.catalog_id_collisions, catalog.CATALOG_ID_COLLISIONS_SQL),
    "repeated_user_film_ratings": (ratings.repeated_user_film_ratings, ratings.REPEATED_USER_FILM_RATINGS_SQL),
    "user_rating_activity": (ratings.user_rating_activity, ratings.USER_RATING_ACTIVITY_SQL),
    "ratings_with_timestamps": (ratings.ratings_with_timestamps, ratings.RATINGS_WITH_TIMESTAMPS_SQL),
    "rating_counts_by_value": (ratings.rating_counts_by_value, ratings.RATING_COUNTS_BY_VALUE_SQL),
    "rating_counts_pivot": (ratings.rating_counts_pivot, ratings.RATING_COUNTS_PIVOT_SQL),
    "film_rating_counts": (ratings.film_rating_counts, ratings.FILM_RATING_COUNTS_SQL),
    "describe_ratings": (ratings.describe_ratings, ratings.DESCRIBE_RATINGS_SQL),
    "film_rating_summary": (ratings.film_rating_summary, ratings.FILM_RATING_SUMMARY_SQL),
    "monthly_rating_counts": (ratings.monthly_rating_counts, ratings.MONTHLY_RATING_COUNTS_SQL),
    "dedupe_ratings": (ratings.dedupe_ratings, ratings.DISTINCT_RATINGS_SQL),
    "most_rated_films": (ratings.most_rated_films, ratings.MOST_RATED_FILMS_SQL),
    "orphan_ratings": (ratings.orphan_ratings, ratings.ORPHAN_RATINGS_SQL),
    "rating_histogram": (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    "filter_movie_records": (infobox.filter_movie_records, infobox.MOVIE_RECORDS_SQL),
    "extract_imdb_id": (infobox.extract_imdb_id, infobox.IMDB_IDS_SQL),
    "dedupe_infobox_by_imdb": (infobox.dedupe_infobox_by_imdb, infobox.FIRST_MOVIE_RECORDS_SQL),
    "stage_row_counts": (infobox.stage_row_counts, infobox.STAGE_ROW_COUNTS_SQL),
    "infobox_key_catalog": (infobox.infobox_key_catalog, infobox.KEY_CATALOG_SQL),
    "join_list_cells": (infobox.join_list_cells, infobox.LIST_CELL_TEXTS_SQL),
    "strip_citations": (infobox.strip_citations, infobox.BUDGET_WITHOUT_FOOTNOTES_SQL),
    "normalize_dates": (infobox.normalize_dates, infobox.RELEASE_DATES_SQL),
    "normalize_duration": (infobox.normalize_duration, infobox.RUNNING_MINUTES_SQL),
    "duration_pattern_coverage": (infobox.duration_pattern_coverage, infobox.DURATION_PATTERN_COVERAGE_SQL),
    "non_text_cells": (infobox.non_text_cells, infobox.NON_TEXT_CELLS_SQL),
    "language_value_counts": (infobox.language_value_counts, infobox.LANGUAGE_VALUE_COUNTS_SQL),
    "infobox_record_slices": (infobox.infobox_record_slices, infobox.RECORD_SLICES_SQL),
    "duplicate_imdb_report": (movies.duplicate_imdb_report, movies.DUPLICATE_IMDB_REPORT_SQL),
    "null_id_pairs": (movies.null_id_pairs, movies.NULL_ID_PAIRS_SQL),
    "catalog_films_without_infobox": (movies.catalog_films_without_infobox, movies.CATALOG_FILMS_WITHOUT_INFOBOX_SQL),
    "infobox_without_catalog": (movies.infobox_without_catalog, movies.INFOBOX_WITHOUT_CATALOG_SQL),
    "title_mismatches": (movies.title_mismatches, movies.TITLE_MISMATCHES_SQL),
    "wiki_null_release_dates": (movies.wiki_null_release_dates, movies.WIKI_NULL_RELEASE_DATES_SQL),
    "date_outlier_rows": (movies.date_outlier_rows, movies.DATE_OUTLIER_ROWS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_null_id_pairs_at_larger_size(spark, data_root):
    # The smaller folders hold no pair of id-less films; this size does.
    data_dir = f"{data_root}/sf0.1"
    assert_same(movies.null_id_pairs(spark, data_dir), duck(data_dir), movies.NULL_ID_PAIRS_SQL)
