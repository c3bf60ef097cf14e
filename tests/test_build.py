"""End-to-end build tests on five synthetic movies, from source files to exported star schema."""

import csv
import gzip
import json
import shutil
from pathlib import Path

import pytest

from reelmart import cli
from reelmart.plans.build import STAGE_NAMES, Build, StageFailed
from reelmart.plans.warehouse import Warehouse
from reelmart.schemas import Star
from reelmart.settings import BuildSettings, PruneRules
from reelmart.sources.raw import RawInputs
from tests.support import assert_same_table, collect_rows

SETTINGS = BuildSettings(PruneRules(min_total_ratings=2))

INPUT_FILES = {
    "movies.csv": """movieId,title,genres
1,Alpha (1995),Comedy|Drama
2,"Beta, The",(no genres listed)
3,Gamma (2001) ,
4,Delta (2010),Action
5,Epsilon (2020),Horror
""",
    "links.csv": "movieId,imdbId,tmdbId\n1,0000042,10.0\n2,12345678,20\n3,7,30\n4,8,\n",
    "ratings.csv": """userId,movieId,rating,timestamp
1,1,4.0,946684799
2,1,3.0,946684800
3,1,3.5,946684800
4,1,3.5,946684800
1,2,5.0,946684800
2,2,4.0,946684800
1,3,1.0,946684800
2,3,2.0,951868800
1,4,2.5,954547200
1,99,3.0,946684800
""",
    "tags.csv": "userId,movieId,tag,timestamp\n1,1,fun,946684800\n1,2,,951868800\n",
    "title.basics.tsv.gz": (
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\t"
        "isAdult\tstartYear\truntimeMinutes\tgenres\n"
        "tt0000042\tmovie\tA\tA\t0\t1994\t90\tComedy\n"
        "tt12345678\ttvSeries\tB\tB\t0\t2005\t45\tDrama\n"
        "tt0000007\tmovie\tC\tC\t0\t2002\t\\N\tCrime,Drama\n"
    ),
    "title.ratings.tsv.gz": (
        "tconst\taverageRating\tnumVotes\ntt0000042\t7.5\t100\ntt12345678\t8.0\t50\n"
    ),
    "title.crew.tsv.gz": "tconst\tdirectors\ntt0000042\tnm1,nm2\ntt12345678\tnm2\ntt0000008\tnm9\n",
    "name.basics.tsv.gz": "nconst\tprimaryName\nnm1\tDirector One\nnm2\tDirector Two\n",
    "details/10.json": """{"title": "Alpha", "release_date": "", "original_language": "en",
        "budget": 0, "production_companies": [{"name": "Studio A"}, {"name": "Studio B"}]}""",
    "details/20.json": '{"release_date": "2006-05-04", "original_language": "fr"}',
    "responses.jsonl": """{"response_id": 1, "tmdb_id": 30, "fetched_sec": 5, "http_status": 404}
{"response_id": 2, "tmdb_id": 20, "fetched_sec": 6, "http_status": 200, "body": "{}"}
{"response_id": 3, "tmdb_id": 77, "fetched_sec": 7, "http_status": 200, "body": "{}"}
""",
}


@pytest.fixture(scope="module")
def published(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("published")
    (input_dir / "details").mkdir()
    for name, text in INPUT_FILES.items():
        content = text.encode()
        (input_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def built(spark, published, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(
            ["build", "--input", published, "--output", root, "--min-ratings", "2"]
        )
        == 0
    )
    return Warehouse(spark, root)


@pytest.fixture
def warehouse(spark, built, tmp_path):
    """Return a copy of the built warehouse that a test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(built.root, tmp_path / "warehouse")))


def read_exported_rows(warehouse: Warehouse, table: str, *columns: str) -> list[tuple]:
    files = sorted(Path(warehouse.root, "final", table).rglob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    return [tuple(row[name] for name in columns or row) for row in rows]


def get_stage_attempts(warehouse: Warehouse) -> list[int]:
    return [warehouse.reports.latest(stage)["attempt"] for stage in STAGE_NAMES]


def test_fact_movie_month_export(built):
    assert read_exported_rows(built, "fact_movie_month") == [
        ("1", "199912", "1", "4.0", "0"),
        ("1", "200001", "3", "3.3333", "1"),
        ("2", "200001", "2", "4.5", "0"),
        ("3", "200001", "1", "1.0", "0"),
        ("2", "200003", "0", "", "1"),
        ("3", "200003", "1", "2.0", "0"),
    ]


def test_dim_date_export(built):
    assert read_exported_rows(built, "dim_date") == [
        ("199912", "1999-12-01", "1999", "12", "December", "Q4", "1999-12", "1990"),
        ("200001", "2000-01-01", "2000", "1", "January", "Q1", "2000-01", "2000"),
        ("200003", "2000-03-01", "2000", "3", "March", "Q1", "2000-03", "2000"),
    ]


def test_dim_movie_export(built):
    assert read_exported_rows(
        built, "dim_movie", "release_year", "primary_genre", "effective_genres"
    ) == [
        ("1995", "Comedy", "Comedy|Drama"),
        ("2006", "Unknown", "(no genres listed)"),
        ("2002", "Unknown", "Crime,Drama"),
    ]
    assert read_exported_rows(
        built, "dim_movie", "title_type", "director_name", "tmdb_primary_company"
    ) == [
        ("movie", "Director One", "Studio A"),
        ("", "Director Two", ""),
        ("movie", "", ""),
    ]


def test_each_stage_writes_report(built):
    base, titled, pruned, detailed, final = (
        built.reports.latest(s)["report"] for s in STAGE_NAMES
    )
    assert (base["rows"]["dim_movie"], base["rows"]["dim_date"]) == (5, 4)
    assert list(titled["coverage"].values()) == [5, 2, 0.4, 2, 0.4, 2, 0.4, 0]
    assert list(pruned["changes"].values()) == [5, 3, 2, 8, 6, 2, 4, 3, 1]
    assert [n for name, n in detailed["coverage"].items() if "rows" in name] == [
        3,
        2,
        2,
        1,
        1,
    ]
    assert list(final["audit"].values()) == [0] * 11 + [3, 3, 6]


def test_cache_adds_only_requested_ids_and_preserves_existing_entries(built):
    cached_rows = collect_rows(
        built.cache.read(), "tmdb_id", "fetch_status", "response_id"
    )
    assert cached_rows == [(10, "ok", None), (20, "ok", None), (30, "not_found", 1)]


def test_resuming_completed_build_is_noop(spark, published, warehouse):
    Build(RawInputs(spark, published), warehouse, SETTINGS).run(resume=True)
    assert get_stage_attempts(warehouse) == [1] * 5


def test_changed_settings_rerun_only_affected_and_downstream_stages(
    spark, published, warehouse
):
    relaxed_settings = BuildSettings(PruneRules(0, 0), force_refresh=True)
    Build(RawInputs(spark, published), warehouse, relaxed_settings).run(resume=True)
    assert get_stage_attempts(warehouse) == [1, 1, 2, 2, 2]
    languages = read_exported_rows(
        warehouse, "dim_movie", "movie_key", "tmdb_original_language"
    )
    assert languages == [("1", "en"), ("2", ""), ("3", ""), ("4", ""), ("5", "")]


def test_new_export_replaces_and_archives_previous_export(spark, published, warehouse):
    strict_settings = BuildSettings(PruneRules(4, 2), staging_csv=True)
    Build(RawInputs(spark, published), warehouse, strict_settings).run(resume=True)
    assert read_exported_rows(warehouse, "fact_movie_month", "month_key") == [
        ("199912",),
        ("200001",),
    ]
    (archived_file,) = Path(warehouse.root, "final_releases", "fact_movie_month").glob(
        "*/*.csv"
    )
    assert len(archived_file.read_text().splitlines()) == 1 + 6
    assert warehouse.staging_export("movie_activity_stats").read().count() == 5


def test_reloaded_exports_can_be_republished(spark, built, tmp_path):
    for table in Star._fields:
        export_dir = built.export(table).folder()
        cli.main(["reload", table, "--csv", export_dir, "--output", str(tmp_path)])
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    assert cli.main(["build", *path_args, "--stage", "finalize_star"]) == 0
    for table in Star._fields:
        assert read_exported_rows(
            Warehouse(spark, str(tmp_path)), table
        ) == read_exported_rows(built, table)


def test_incremental_load_requires_existing_aggregates(spark, published, warehouse):
    with pytest.raises(StageFailed, match="can take no load"):
        Build(RawInputs(spark, published), warehouse, BuildSettings(load=2)).run()


def test_failed_stage_is_reported_and_rerun_on_resume(
    spark, published, built, warehouse, capsys
):
    command = [
        "build",
        "--input",
        published,
        "--output",
        warehouse.root,
        "--min-ratings",
        "2",
    ]
    assert (
        cli.main([*command, "--resume", "--source", f"title_crew={published}/tags.csv"])
        == 1
    )
    assert "stage enrich_with_imdb failed" in capsys.readouterr().err
    with pytest.raises(StageFailed, match="enrich_with_imdb broke off"):
        Build(RawInputs(spark, published), warehouse, SETTINGS).run_stage("prune_star")

    assert cli.main([*command, "--resume"]) == 0
    assert get_stage_attempts(warehouse) == [1, 3, 3, 3, 3]
    for resumed_df, expected_df in zip(
        warehouse.published_star(), built.published_star()
    ):
        assert_same_table(resumed_df, expected_df)


def test_cli_runs_single_stage_with_release_year_filter(published, warehouse, capsys):
    path_args = ["--input", published, "--output", warehouse.root]
    cli.main(
        [
            "build",
            *path_args,
            "--stage",
            "prune_star",
            "--min-ratings=2",
            "--min-release-year",
        ]
    )
    assert json.loads(capsys.readouterr().out)["changes"]["movies_after"] == 1
    assert collect_rows(warehouse.working_star("pruned").dim_movie, "movie_key") == [
        (3,)
    ]


def test_cli_writes_query_result(spark, published, tmp_path, capsys):
    cli.main(
        [
            "query",
            "movie_activity_stats",
            "--input",
            published,
            "--output",
            str(tmp_path),
        ]
    )
    stats_df = spark.read.parquet(json.loads(capsys.readouterr().out)["folder"])
    assert collect_rows(stats_df)[0] == (1, 4, 1, 2, pytest.approx(3.66665))


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    described_queries = [
        line.split()[0] for line in capsys.readouterr().out.splitlines() if "." in line
    ]
    assert described_queries == list(cli.QUERIES)
