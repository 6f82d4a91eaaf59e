"""Jobs that write the lake: landing, chunked JSON, backups, stars, catalog and the daily refresh.

Every write goes through ``cinelake.sources.lake.publish``: a fresh version
folder per table and run, committed to the run log only after the write
succeeded.  Reruns therefore never append twice, and a run stopped at any step
resumes by skipping the steps already committed for its run date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import latest_per_key
from cinelake.operators.lineage import materialize
from cinelake.operators.quality import key_violations, reference_violations, union_all
from cinelake.operators.ranking import number_rows
from cinelake.plans import actors, search, trusted, wide
from cinelake.plans import rentals as rental_plans
from cinelake.plans import sales as sales_plans
from cinelake.plans import stars as star_plans
from cinelake.sources.catalog import switch_versions
from cinelake.sources.files import LOCAL_MOVIE_COLUMNS, LOCAL_SERIES_COLUMNS, text_schema
from cinelake.sources.lake import Version, current_version, lake_root, publish, read_version
from cinelake.sources.folders import beside, put_in_place
from cinelake.sources.named_files import write_named_files
from cinelake.sources.sinks import write_json_files
from cinelake.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2024, 6, 3)
DEFAULT_DATABASE = "lake"
CHUNK_SIZE = 100

# Entity folder name -> (input table, CSV columns) of the local exports.
LOCAL_ENTITIES = {
    "Movies": ("local_movies", LOCAL_MOVIE_COLUMNS),
    "Series": ("local_series", LOCAL_SERIES_COLUMNS),
}

# Landed exports are pipe-delimited with a header.  Values are written exactly:
# no trimming, quotes doubled, and a true null written as the NUL character so
# that null, the empty string and the \N marker stay three different values.
LANDED_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def source_lake_root(spark: SparkSession, source_dir: str) -> str:
    """A lake root of this session kept apart for each input folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{tag}"


# Landing ---------------------------------------------------------------------


def land_local_exports(spark: SparkSession, source_dir: str, root: str, as_of: dt.date) -> dict[str, Version]:
    """Lands the local film and series rows unchanged as CSV under raw/local/csv/<entity>/yyyy/MM/dd.

    Landing a day again replaces that day's folder; other days stay as they were.
    """
    versions = {}
    for entity, (table, columns) in LOCAL_ENTITIES.items():
        rows = read_table(spark, source_dir, table).select(*columns)
        versions[entity] = publish(
            rows, root, "raw", entity, as_of, fmt="csv", options=LANDED_CSV_OPTIONS,
            folder=f"{root}/raw/local/csv/{entity}", skip_empty=False, replace_day=True,
        )
    return versions


def read_landed_titles(spark: SparkSession, root: str, entity: str, as_of: dt.date) -> DataFrame:
    """The local export rows landed for ``as_of``, every column as text."""
    version = current_version(spark, root, entity, as_of)
    if version is None:
        raise FileNotFoundError(f"nothing landed for {entity} on {as_of}")
    reader = spark.read.schema(text_schema(LOCAL_ENTITIES[entity][1]))
    for key, value in LANDED_CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(version.path)


def landed_counts(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Rows landed per entity for ``as_of``, counted by reading the landed files back."""
    counts = [
        read_landed_titles(spark, root, entity, as_of)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(entity).alias("entity"), F.lit(as_of).alias("ingest_date"), "row_count")
        for entity in LOCAL_ENTITIES
    ]
    return union_all(counts)


# Chunked JSON ------------------------------------------------------------------


def chunk_numbers(records: DataFrame, key: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Numbers distinct keys ascending and maps number n to chunk ``floor((n - 1) / size) + 1``."""
    numbered = number_rows(records.select(key).distinct(), [F.col(key).asc()], "__n")
    return numbered.select(key, (F.floor((F.col("__n") - 1) / size) + 1).cast("bigint").alias("file_no"))


def write_chunked_json(records: DataFrame, key: str, path: str, size: int = CHUNK_SIZE, prefix: str = "movies") -> DataFrame:
    """Writes ``records`` as JSON array files of at most ``size`` records in key order; returns the chunk map.

    The files ``<prefix>_1.json``, ``<prefix>_2.json``, ... take the place of
    the folder ``path`` as a whole.
    """
    chunks = chunk_numbers(records, key, size)
    written = beside(path)
    write_json_files(records.join(chunks, key), written, "file_no", [F.col(key)], prefix)
    put_in_place(records.sparkSession, written, path)
    return chunks


# Backups -----------------------------------------------------------------------


def backup_snapshot(lines: DataFrame, root: str, backup_date: dt.date) -> Version:
    """Writes every line unchanged as gzip CSV under the backup date; a later snapshot of a date replaces it."""
    return publish(
        lines, root, "backup", "shop_sales", backup_date, fmt="csv",
        options={**LANDED_CSV_OPTIONS, "sep": ",", "compression": "gzip"}, skip_empty=False, replace_day=True,
    )


def snapshot_summary(spark: SparkSession, version: Version) -> DataFrame:
    """Rows and distinct batch files of a snapshot, read back from its files."""
    reader = spark.read.schema(", ".join(f"{c} string" for c in sales_plans.LINE_COLUMNS))
    for key, value in {**LANDED_CSV_OPTIONS, "sep": ","}.items():
        reader = reader.option(key, value)
    back = reader.csv(version.path)
    return back.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_file").alias("files")
    ).select(F.lit(version.as_of).alias("backup_date"), "rows", "files")


# Stars in the catalog ----------------------------------------------------------


def publish_star(star: star_plans.Star, root: str, as_of: dt.date) -> dict[str, Version]:
    """Writes every table of ``star`` with its partition layout."""
    return {
        name: publish(star[name], root, "refined", name, as_of, partition_by=star.layout[name], skip_empty=False)
        for name in star.names
    }


def registered_counts(spark: SparkSession, versions: dict[str, Version], database: str = DEFAULT_DATABASE) -> DataFrame:
    """table_name, partition_columns and row_count read back through the catalog."""
    return union_all([
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(version.partition_columns)).alias("partition_columns"),
            "row_count",
        )
        for name, version in versions.items()
    ])


def publish_rental_star(rentals: DataFrame, root: str, as_of: dt.date, database: str = DEFAULT_DATABASE) -> dict[str, Version]:
    """Writes the rental star, checks its keys, and only then moves its readers over as a whole.

    Raises when a key occurs twice or a part of it is null.
    """
    spark = rentals.sparkSession
    versions = {
        name: publish(rows, root, "refined", name, as_of, partition_by=rental_plans.STAR_TABLES[name][1], skip_empty=False)
        for name, rows in rental_plans.star(rentals).items()
    }
    checks = [
        key_violations(read_version(spark, versions[name]), keys).withColumn("table_name", F.lit(name))
        for name, (keys, _) in rental_plans.STAR_TABLES.items()
    ]
    broken = union_all(checks).where("violations > 0").collect()
    if broken:
        raise RuntimeError(f"rental star keys are broken: {[(r.table_name, r.check_name, r.violations) for r in broken]}")
    switch_versions(spark, database, "rental_star", versions)
    return versions


def publish_normalized_rentals(
    rentals: DataFrame, root: str, as_of: dt.date, database: str, names: Sequence[str] = tuple(rental_plans.TABLE_KEYS)
) -> dict[str, DataFrame]:
    """Writes the named normalized rental tables with their keys declared, and reads them back from the catalog."""
    spark, tables = rentals.sparkSession, rental_plans.normalized(rentals)
    for name in names:
        version = publish(tables[name], root, "trusted", name, as_of, skip_empty=False)
        switch_versions(spark, database, name, {name: version}, rental_plans.TABLE_KEYS)
    return {name: spark.table(f"{database}.{name}") for name in names}


# Key checks --------------------------------------------------------------------

# (fact, key column, dimension, dimension key) of every star reference.
STAR_REFERENCES = [
    ("fato_lucro_filmes", "id_filme", "dim_filmes", "id_filme"),
    ("fato_lucro_filmes", "id_genero", "dim_generos_filmes", "id_genero"),
    ("fato_lucro_filmes", "data_lancamento", "dim_datas", "data_lancamento"),
    ("fato_formato_series", "id_serie", "dim_series", "id_serie"),
    ("fato_formato_series", "id_genero", "dim_generos_series", "id_genero"),
    ("fato_formato_series", "id_idioma", "dim_idiomas", "id_idioma"),
    ("fato_formato_series", "id_duracao", "dim_duracao", "id_duracao"),
    ("fato_formato_series", "data_primeira_exibicao", "dim_primeira_exibicao", "data_primeira_exibicao"),
    ("fato_formato_series", "data_ultima_exibicao", "dim_ultima_exibicao", "data_ultima_exibicao"),
]


def star_keys(movie: star_plans.Star, series: star_plans.Star) -> DataFrame:
    """Per fact reference: null keys, orphan fact rows and duplicated dimension key values."""
    tables = {**{n: movie[n] for n in movie.names}, **{n: series[n] for n in series.names}}
    return union_all([
        reference_violations(tables[fact_name], key, tables[dim_name], dim_key).select(
            F.lit(fact_name).alias("fact"), F.lit(key).alias("key_column"),
            *[F.col(m).cast("bigint").alias(m) for m in ("null_keys", "orphans", "dim_duplicates")],
        )
        for fact_name, key, dim_name, dim_key in STAR_REFERENCES
    ])


# Daily refresh -----------------------------------------------------------------


def _step(spark: SparkSession, root: str, name: str, as_of: dt.date, build: Callable[[], DataFrame],
          zone: str = "trusted", partition_by: tuple[str, ...] = ()) -> tuple[Version | None, DataFrame]:
    """Runs one output of the refresh unless it is already committed for ``as_of``; gives its version and rows.

    A trusted table without rows is not written and has no version.  Refined
    tables are, so that their readers see that they are empty.
    """
    version, rows = current_version(spark, root, name, as_of), None
    if version is None:
        rows = build()
        version = publish(rows, root, zone, name, as_of, partition_by=partition_by, skip_empty=zone == "trusted")
    return version, read_version(spark, version) if version else spark.createDataFrame([], rows.schema)


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of: dt.date = DEFAULT_RUN_DATE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Lands, cleans, merges and models the lake for ``as_of``; safe to rerun after a failure.

    Each output is read back from its committed version by the next step, so
    every intermediate table is computed once and lineage stays short.
    Returns table_name and row_count per written table (trusted tables without
    rows are not written), and raises when the key
    check finds fact rows whose keys have no dimension row.
    """
    versions: dict[str, Version] = {}
    if any(current_version(spark, root, entity, as_of) is None for entity in LOCAL_ENTITIES):
        land_local_exports(spark, source_dir, root, as_of)
    for entity in LOCAL_ENTITIES:
        versions[f"raw_local_{entity.lower()}"] = current_version(spark, root, entity, as_of)

    def step(name: str, build: Callable[[], DataFrame], **kwargs) -> DataFrame:
        version, rows = _step(spark, root, name, as_of, build, **kwargs)
        if version:
            versions[name] = version
        return rows

    local_movies = step("trusted_local_movies",
                        lambda: trusted.clean_local_movies(read_landed_titles(spark, root, "Movies", as_of)))
    local_series = step("trusted_local_series",
                        lambda: trusted.clean_local_series(read_landed_titles(spark, root, "Series", as_of)))
    api_movies = step("trusted_api_movies", lambda: trusted.trusted_api_movies(spark, source_dir),
                      partition_by=("anoLancamento",))
    api_series = step("trusted_api_series", lambda: trusted.trusted_api_series(spark, source_dir),
                      partition_by=("anoPrimeiraExibicao",))
    genre_docs = read_table(spark, source_dir, "genre_lists")
    movie_genres = step("trusted_genres_movie", lambda: trusted.genre_lookup_of(genre_docs, "movie"))
    tv_genres = step("trusted_genres_tv", lambda: trusted.genre_lookup_of(genre_docs, "tv"))
    movies = step("movies_wide", lambda: wide.build_movies_wide(api_movies, local_movies, movie_genres),
                  zone="refined")
    series = step("series_wide", lambda: wide.build_series_wide(api_series, local_series, tv_genres),
                  zone="refined")

    star_versions: dict[str, Version] = {}
    for star in (star_plans.build_movie_star(movies), star_plans.build_series_star(series)):
        for name in star.names:
            star_versions[name], _ = _step(spark, root, name, as_of, lambda n=name, s=star: s[n],
                                           zone="refined", partition_by=star.layout[name])
    versions.update(star_versions)

    movie_star, series_star = (
        star_plans.Star(fact_name, {n: (lambda n=n: read_version(spark, star_versions[n])) for n in layout}, layout)
        for fact_name, layout in (
            ("fato_lucro_filmes", star_plans.MOVIE_STAR_LAYOUT), ("fato_formato_series", star_plans.SERIES_STAR_LAYOUT)
        )
    )
    orphans = star_keys(movie_star, series_star).agg(F.sum("orphans")).first()[0]
    if orphans:
        raise RuntimeError(f"star key check found {orphans} fact rows without a dimension row")
    switch_versions(spark, database, "stars", star_versions)
    rows = [(name, v.row_count) for name, v in versions.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Sales reports -----------------------------------------------------------------


def publish_sales(lines: DataFrame, root: str, as_of: dt.date) -> dict[str, Version | None]:
    """Writes the consolidated sales and, if there are any, the quarantined lines as tables."""
    return {
        "sales": publish(sales_plans.consolidate(lines), root, "trusted", "sales", as_of, skip_empty=False),
        "sales_quarantine": publish(sales_plans.quarantine(lines), root, "quarantine", "sales_quarantine", as_of),
    }


def write_batch_reports(report: DataFrame, path: str) -> None:
    """Writes the text ``report_<name>.txt`` for every sales file into the new folder ``path``.

    A slash in the name is written as ``%2F`` and a percent sign as ``%25``.
    """
    texts = sales_plans.report_lines(report).repartition(report.sparkSession.sparkContext.defaultParallelism, "batch_file")
    escaped = F.replace(F.replace("batch_file", F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))
    name = F.concat(F.lit("report"), F.coalesce(F.concat(F.lit("_"), escaped), F.lit("")), F.lit(".txt"))
    write_named_files(texts.select(name.alias("name"), F.concat("value", F.lit("\n")).alias("value")), path)


# Queries over a source folder -------------------------------------------------


def _job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """A root of its own, so that the daily refresh does not take a job's output for its own step."""
    return f"{source_lake_root(spark, source_dir)}/jobs/{job}"


def sales_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes consolidated and quarantined sales and reads the consolidated table back."""
    lines = read_table(spark, source_dir, "shop_sales")
    return read_version(spark, publish_sales(lines, _job_root(spark, source_dir, "sales"), DEFAULT_RUN_DATE)["sales"])


def sales_batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of every sales file, also written as one text per file."""
    report = materialize(sales_plans.batch_report(read_table(spark, source_dir, "shop_sales")))
    write_batch_reports(report, f"{_job_root(spark, source_dir, 'sales')}/reports/run-{uuid.uuid4().hex[:12]}")
    return report


def land_local_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _job_root(spark, source_dir, "landing")
    land_local_exports(spark, source_dir, root, DEFAULT_RUN_DATE)
    return landed_counts(spark, root, DEFAULT_RUN_DATE)


def chunk_api_records(spark: SparkSession, source_dir: str) -> DataFrame:
    root = source_lake_root(spark, source_dir)
    records = materialize(latest_per_key(read_table(spark, source_dir, "movie_details"), ["id"]))
    chunks = write_chunked_json(records, "id", f"{root}/raw/api/json/chunks/{DEFAULT_RUN_DATE:%Y/%m/%d}")
    return chunks.select(F.col("id").alias("movie_id"), "file_no")


def enrich_search_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched films of the default search, also written as JSON arrays under the landing date."""
    films = materialize(search.enrich_search_results(spark, source_dir))
    root = _job_root(spark, source_dir, "search")
    write_chunked_json(films, "id", f"{root}/raw/api/json/{DEFAULT_RUN_DATE:%Y/%m/%d}")
    return films


def actor_gross_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The actors by total gross, also written as a text report."""
    ranking = materialize(actors.actor_gross_ranking(spark, source_dir))
    path = f"{_job_root(spark, source_dir, 'actors')}/reports/gross_ranking"
    written = beside(path)
    actors.write_gross_report(ranking, written)
    put_in_place(spark, written, path)
    return ranking


def sales_backup_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    root = source_lake_root(spark, source_dir)
    version = backup_snapshot(read_table(spark, source_dir, "shop_sales"), root, DEFAULT_RUN_DATE)
    return snapshot_summary(spark, version)


def register_lake_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _job_root(spark, source_dir, "catalog")
    versions = {}
    movie_star = star_plans.movie_star_of(spark, source_dir, materialized=True)
    versions.update(publish_star(movie_star, root, DEFAULT_RUN_DATE))
    versions.update(publish_star(star_plans.series_star_of(spark, source_dir), root, DEFAULT_RUN_DATE))
    switch_versions(spark, DEFAULT_DATABASE, "stars", versions)
    return registered_counts(spark, versions)


def rental_star_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the rental star and counts its tables through the catalog."""
    root = _job_root(spark, source_dir, "rentals")
    versions = publish_rental_star(read_table(spark, source_dir, "car_rentals"), root, DEFAULT_RUN_DATE)
    keys = F.create_map(*[F.lit(v) for name, (key, _) in rental_plans.STAR_TABLES.items() for v in (name, ",".join(key))])
    return registered_counts(spark, versions).select("table_name", keys[F.col("table_name")].alias("key_columns"), "partition_columns", "row_count")


def _normalized(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    root = _job_root(spark, source_dir, "rentals")
    return publish_normalized_rentals(read_table(spark, source_dir, "car_rentals"), root, DEFAULT_RUN_DATE, "rentals", names)


def rental_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_customers")["rental_customers"]


def rental_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_sellers")["rental_sellers"]


def rental_fuels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_fuels")["rental_fuels"]


def rental_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_cars")["rental_cars"]


def rental_odometer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_odometer")["rental_odometer"]


def rental_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _normalized(spark, source_dir, "rental_bookings")["rental_bookings"]


def rental_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key report over the written tables, so that the wide table is read once per table and no more."""
    return rental_plans.key_report(_normalized(spark, source_dir, *rental_plans.TABLE_KEYS))


def star_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key report over both stars; every key of a fact is checked on its own, so the facts are stored first."""
    movie, series = star_plans.movie_star_of(spark, source_dir, materialized=True), star_plans.series_star_of(spark, source_dir)
    return star_keys(movie.with_stored_fact(), series.with_stored_fact())


def lake_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_refresh(spark, source_dir, source_lake_root(spark, source_dir))
