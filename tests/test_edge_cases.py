"""Small hand-built inputs for the rules where Spark's defaults and the lake's semantics differ."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import data_dir

from cinelake.functions import above_floor_or_unknown, whole_years_between, words
from cinelake.operators.aggregate import exact_median
from cinelake.operators.lineage import stage
from cinelake.operators.ranking import dense_ids, top_k_with_ties
from cinelake.plans import apps, drills, film_views, rentals, search, series_views, stars, trusted, wide
from cinelake.plans.stars import Star

UNKNOWN = "\\N"


def test_floor_test_keeps_unknown_and_never_raises(spark):
    df = spark.createDataFrame([("2001",), ("2000",), (UNKNOWN,), (None,), ("abc",), (" 2005 ",)], "y string")
    kept = sorted(r.y for r in df.where(above_floor_or_unknown(F.col("y"), 2000)).collect())
    assert kept == [" 2005 ", "2001", UNKNOWN]


def test_first_runtime_of_empty_or_null_array_is_null(spark):
    df = spark.createDataFrame([([45, 60],), ([],), (None,)], "r array<bigint>")
    assert [r[0] for r in df.select(F.get("r", 0)).collect()] == [45, None, None]


def _api_movies(spark, rows):
    return spark.createDataFrame(
        rows,
        "movie_id bigint, imdb_id string, tituloPrincipal string, tituloOriginal string, dataLancamento string, "
        "anoLancamento int, genero string, orcamento bigint, receita bigint",
    )


def _local_movies(spark, rows):
    return spark.createDataFrame(
        rows, "id string, tituloPrincipal string, tituloOriginal string, anoLancamento string, genero string"
    )


def test_reconcile_prefers_api_and_drops_local_only_titles(spark):
    api = _api_movies(spark, [
        (1, "tt1", "Api One", None, "2010-01-02", 2010, "Drama", 10, 30),
        (2, "tt2", None, "Orig Two", "", None, "", 5, 7),
    ])
    local = _local_movies(spark, [
        ("tt2", "Local Two", "Local Orig", "1999", "Sci-Fi"),
        ("tt3", "Local Only", "x", "2001", "Fantasy"),
    ])
    rows = {r.id_imdb: r for r in wide.reconcile_movies(api, local).collect()}
    assert set(rows) == {"tt1", "tt2"}
    assert rows["tt2"].titulo_principal == "Local Two"
    assert rows["tt2"].titulo_original == "Orig Two"
    assert rows["tt2"].ano_lancamento == 1999
    assert rows["tt2"].generos == ""
    assert rows["tt2"].data_lancamento is None


def test_empty_genre_text_gives_one_empty_item(spark):
    genres = spark.createDataFrame([(18, "Drama")], "id bigint, name string")
    api = _api_movies(spark, [(1, "tt1", "A", "A", "2010-01-02", 2010, "", 10, 30)])
    out = wide.build_movies_wide(api, _local_movies(spark, []), genres).collect()
    assert [(r.genero, r.id_genero) for r in out] == [("", None)]


def _api_series(spark, rows):
    return spark.createDataFrame(
        rows,
        "serie_id bigint, imdb_id string, tituloPrincipal string, tituloOriginal string, paisOriginal string, "
        "idiomas string, idiomaOriginal string, genero string, dataPrimeiraExibicao string, "
        "anoPrimeiraExibicao int, dataUltimaExibicao string, anoUltimaExibicao int, minutosPorEpisodio bigint, "
        "numeroEpisodios bigint, numeroTemporadas bigint, popularidade double, notaMedia double, "
        "numeroVotos bigint, status string",
    )


def _local_series(spark, rows):
    return spark.createDataFrame(
        rows,
        "id string, tituloPrincipal string, tituloOriginal string, anoLancamento string, anoTermino string, "
        "tempoMinutos string, genero string, notaMedia string, numeroVotos string",
    )


def test_series_explode_trims_items_and_falls_back_to_original_language(spark):
    tv = spark.createDataFrame([(10765, "Sci-Fi & Fantasy")], "id bigint, name string")
    api = _api_series(spark, [
        (1, "tt1", "S", "S", "US, GB", "en,fr", "en", "Sci-Fi & Fantasy", "2010-01-01", 2010, None, None,
         None, 10, 2, 7.9, 8.0, 50, "Ended"),
        (2, "tt2", "T", "T", "", " ", "ja", "Drama", "2011-01-01", 2011, None, None, 30, 7, 0, 1.2, 7.0, 12, "x"),
    ])
    rows = wide.build_series_wide(api, _local_series(spark, []), tv).collect()
    first = sorted((r.pais_original, r.idioma) for r in rows if r.id_serie == 1)
    assert first == [("GB", "en"), ("GB", "fr"), ("US", "en"), ("US", "fr")]
    assert {r.popularidade for r in rows if r.id_serie == 1} == {7}
    second = [(r.pais_original, r.idioma, r.id_genero) for r in rows if r.id_serie == 2]
    assert second == [("", "ja", None)]


def test_series_with_null_genre_everywhere_is_dropped(spark):
    tv = spark.createDataFrame([], "id bigint, name string")
    api = _api_series(spark, [
        (1, "tt1", "S", "S", "US", "en", "en", None, None, None, None, None, None, 1, 1, 3.0, 8.0, 50, "x"),
    ])
    assert wide.build_series_wide(api, _local_series(spark, []), tv).count() == 0


def test_titles_differing_in_local_genres_give_each_genre_once(spark):
    """Without a genre from the API, every local variant of a title adds its own; null texts add none."""
    genres = spark.createDataFrame([(14, "Fantasy"), (18, "Drama"), (19, "Drama")], "id bigint, name string")
    films = _api_movies(spark, [(1, "tt1", "A", "A", "2010-01-02", 2010, None, 10, 30), (None, None, None, None, None, None, "Drama,Drama", 1, 2)])
    local = [("tt1", "A", "A", "2010", text) for text in ("Fantasy,Drama", "Drama", "", None)]
    rows = wide.build_movies_wide(films, _local_movies(spark, local), genres).collect()
    assert Counter((r.id_movie, r.genero, r.id_genero) for r in rows) == Counter(
        [(1, "Fantasy", 14), (1, "Drama", 18), (1, "Drama", 19), (1, "", None), (None, "Drama", 18), (None, "Drama", 19)]
    )
    series = _api_series(spark, [
        (1, "tt1", "S", "S", "US,US", "en,fr, en", "en", None, None, None, None, None, None, 1, 1, 3.0, 8.0, 50, "x"),
    ])
    variants = [("tt1", "S", "S", "2010", "2012", "30", text, "8.0", "50") for text in ("Fantasy", "Fantasy,Other", None)]
    rows = wide.build_series_wide(series, _local_series(spark, variants), genres).collect()
    assert Counter((r.pais_original, r.idioma, r.genero) for r in rows) == Counter(
        [("US", language, genre) for language in ("en", "fr") for genre in ("Fantasy", "Other")]
    )


def test_repeated_titles_are_removed_before_their_texts_are_split(spark):
    """Afterwards each title has a row for every combination of its items, which costs far more to shuffle."""
    genres = spark.createDataFrame([(18, "Drama")], "id bigint, name string")
    for rows in (
        wide.build_movies_wide(_api_movies(spark, []), _local_movies(spark, []), genres),
        wide.build_series_wide(_api_series(spark, []), _local_series(spark, []), genres),
    ):
        plan = rows._jdf.queryExecution().analyzed().toString()
        assert "Distinct" not in plan and plan.rindex("Generate") < plan.index("Aggregate")


def test_genre_names_follow_the_id_array_and_unknown_ids_vanish(spark):
    listing = spark.createDataFrame(
        [(7, "T", "T", "2020-01-01", 7.0, 10, 1.0, [2, 9, 1], False, 1, 1, "movie_list_1.json",
          dt.datetime(2024, 1, 1))],
        "id bigint, title string, original_title string, release_date string, vote_average double, "
        "vote_count bigint, popularity double, genre_ids array<bigint>, adult boolean, page int, position int, "
        "source_file string, landed_at timestamp_ntz",
    )
    details = spark.createDataFrame([(7, "tt7", dt.datetime(2024, 1, 1))], "id bigint, imdb_id string, landed_at timestamp_ntz")
    lookup = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    row = search.listing_with_genres(listing, details, lookup).first()
    assert row.genero == "b,a"


def test_duration_ids_are_gap_free_and_shared_by_equal_triples(spark):
    df = spark.createDataFrame([(1, 10, None), (1, 10, 30), (1, 10, 30)], "s int, e int, m int")
    ids = dense_ids(df, ["s", "e", "m"], "id").orderBy("id").collect()
    assert [(r.id, r.m) for r in ids] == [(1, None), (2, 30)]


def _tiny_series_star(spark, series_rows, fact_rows):
    fact = spark.createDataFrame(
        fact_rows,
        "id_serie bigint, data_primeira_exibicao date, ano_lancamento smallint, data_ultima_exibicao date, "
        "ano_termino smallint, id_genero bigint, id_idioma int, id_duracao int, popularidade int, "
        "nota_media double, numero_votos int",
    )
    series = spark.createDataFrame(
        series_rows,
        "id_serie bigint, id_imdb string, titulo_principal string, titulo_original string, pais_original string, "
        "idioma_original string, status string",
    )
    genres = spark.createDataFrame([(10765, "Sci-Fi & Fantasy")], "id_genero bigint, genero string")
    builders = {
        "fato_formato_series": lambda: fact,
        "dim_series": lambda: series,
        "dim_generos_series": lambda: genres,
    }
    return Star("fato_formato_series", builders, stars.SERIES_STAR_LAYOUT)


def test_view_limits_count_rows_so_one_series_can_fill_them(spark):
    day = dt.date(2000, 1, 1)
    star = _tiny_series_star(
        spark,
        [(1, "tt1", "Top", "Top", "US", "en", "x"), (1, "tt1", "Top", "Top", "GB", "en", "x"),
         (2, "tt2", "Next", "Next", "US", "en", "x")],
        [(1, day, 2000, day, 2001, 10765, 1, 1, 90, 8.0, 100), (2, day, 2000, day, 2001, 10765, 1, 1, 50, 8.0, 100)],
    )
    top = series_views.popular(star, k=2).orderBy("position").collect()
    assert [(r.id_serie, r.pais_original) for r in top] == [(1, "GB"), (1, "US")]


def test_return_is_null_for_zero_budget(spark):
    films = spark.createDataFrame([(1, 10, 30), (2, 0, 30)], "id_filme bigint, orcamento bigint, receita bigint")
    computed =films.withColumn("lucro", F.col("receita") - F.col("orcamento")).select(
        "id_filme", film_views.return_pct().alias("r")
    )
    assert dict(tuple(r) for r in computed.collect()) == {1: 200.0, 2: None}


def test_whole_years_between(spark):
    pairs = [(dt.date(2010, 6, 15), dt.date(2012, 6, 14)), (dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
             (dt.date(2020, 2, 29), dt.date(2021, 3, 1)), (None, dt.date(2021, 3, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    assert [r[0] for r in df.select(whole_years_between(F.col("a"), F.col("b"))).collect()] == [1, 0, 1, None]


def test_episodes_per_season_is_integer_and_null_for_zero_seasons(spark):
    df = spark.createDataFrame([(7, 2), (7, 0), (7, None)], "e smallint, s smallint")
    got = [r[0] for r in df.select(series_views._int_div(F.col("e"), F.col("s"))).collect()]
    assert got == [3, None, None]


def test_top_k_with_ties_keeps_ties_and_everything_when_short(spark):
    df = spark.createDataFrame([(9,), (8,), (8,), (7,), (None,)], "v int")
    assert sorted(r.v for r in top_k_with_ties(df, "v", 2).collect()) == [8, 8, 9]
    assert sorted(r.v for r in top_k_with_ties(df, "v", 10).collect()) == [7, 8, 8, 9]


def test_words_are_unicode_aware_and_punctuation_is_deleted(spark):
    df = spark.createDataFrame([("Ação, ação! e-mail",), (None,), ("  ",)], "text string")
    counts = dict(tuple(r) for r in df.select(F.explode(words(F.col("text"))).alias("w")).groupBy("w").count().collect())
    assert counts == {"ação": 2, "email": 1}


def test_exact_median_and_three_best_mean(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 9), ("b", 1), ("b", 2)], "k string, v int")
    medians = dict(tuple(r) for r in exact_median(df, ["k"], "v").collect())
    assert medians == {"a": 2.0, "b": 1.5}
    scores = spark.createDataFrame([(1, Decimal("9.00")), (1, Decimal("6.00"))], "entity bigint, score decimal(10,2)")
    row = drills.best_three_mean(scores).first()
    assert row.mean == Decimal("5.00")
    assert row.best == [Decimal("9.00"), Decimal("6.00")]


def test_masking_is_lower_hex_sha1_and_keeps_null(spark):
    df = spark.createDataFrame([("abc",), (None,)], "v string")
    from cinelake.functions import sha1_hex

    got = [r[0] for r in df.select(sha1_hex(F.col("v"))).collect()]
    assert got == [hashlib.sha1(b"abc").hexdigest(), None]
    assert got[0] == "a9993e364706816aba3e25717850c26c9cd0d89d"


def test_rental_time_parts_are_day_month_year(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 3, 9), "9:05", None, None)],
        "idLocacao bigint, dataLocacao date, horaLocacao string, dataEntrega date, horaEntrega string",
    )
    rows = {r.event: r for r in rentals.time_dimension(df).collect()}
    assert (rows["pickup"].dia, rows["pickup"].mes, rows["pickup"].ano) == (9, 3, 2020)
    assert rows["return"].data is None and rows["return"].ano is None


def test_content_rating_is_selected_by_label(spark):
    df = spark.createDataFrame([("a", "Everyone"), ("b", "Everyone"), ("c", "Mature 17+"), ("d", "mature 17+")],
                               "app string, content_rating string")
    assert apps.with_content_rating(df, "Everyone").first().apps == 2
    assert apps.with_content_rating(df).first().apps == 1
    assert apps.with_content_rating(df, "Teen").first().apps == 0


def test_routing_looks_at_file_names_only(spark):
    files = spark.createDataFrame(
        [("ids/series_1.json",), ("ids/series_external_ids_1.json",), ("ids/serie_genres.json",),
         ("movies_2.json",), ("raw/movie_list_3.json",), ("raw/movie_genres.json",), ("notes.txt",)],
        "source_file string",
    )
    routed = dict(tuple(r) for r in search.route_files(files).collect())
    assert routed == {
        "ids/series_1.json": "series", "ids/series_external_ids_1.json": "series_external_ids",
        "ids/serie_genres.json": "series_genres", "movies_2.json": "movies",
        "raw/movie_list_3.json": "movie_listing", "raw/movie_genres.json": "movie_genres",
        "notes.txt": "unrouted",
    }


def test_latest_genre_name_wins(spark):
    docs = spark.createDataFrame(
        [("movie", [(14, "Fantasy")], "movie_genres.json", dt.datetime(2024, 1, 1)),
         ("movie", [(14, "Fantasia"), (15, "X")], "movie_genres.json", dt.datetime(2024, 2, 1)),
         ("tv", [(14, "Kids")], "serie_genres.json", dt.datetime(2023, 1, 1))],
        "kind string, genres array<struct<id bigint, name string>>, source_file string, landed_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in trusted.genre_lookup(docs).collect())
    assert got == [("movie", 14, "Fantasia"), ("movie", 15, "X"), ("tv", 14, "Kids")]


@pytest.mark.parametrize("selections", [
    {}, {"genero": ["Drama"]}, {"pais_original": ["US", "JP"], "numero_temporadas": ["1", "2"]}, {"tempo_minutos": [None], "genero": []},
    {"idioma_original": ["en", None], "genero": ["Sci-Fi & Fantasy"], "tempo_minutos": ["45", None]}, {"genero": ["no such genre"]},
])
def test_facets_under_selections_match_sets_of_series(spark, facet_rows, selections):
    index, rows = facet_rows
    passing = {r.id_serie for r in rows}
    for attribute, allowed in selections.items():
        if allowed:
            passing &= {r.id_serie for r in rows if r.attribute == attribute and r.value in allowed}
    expected = Counter((r.attribute, r.value) for r in rows if r.id_serie in passing)
    assert {(r.attribute, r.value): r.series for r in series_views.facets(index, selections).collect()} == expected


@pytest.fixture(scope="module")
def facet_rows(spark):
    star = stars.series_star_of(spark, data_dir("odd"))
    return stage(series_views.facet_index(star)), series_views.series_attributes(star).collect()
