"""Test source file readers and export writers. All data, including malformed data, is synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reelmart.plans.warehouse import Warehouse
from reelmart.sources import delimited
from reelmart.sources.document_files import land_document_files
from reelmart.sources.exports import CsvExport
from reelmart.sources.queries import ingest_rating_drops
from reelmart.sources.raw import RawInputs
from reelmart.sources.stored import StoredTable
from reelmart.sources.title_dumps import ingest_dumps
from tests.support import make_df, get_physical_plan, collect_rows, settings

EDGE_CASE_TEXTS = [
    " x ",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "NA",
    "null",
    "\\N",
    "#é🎬",
]


def write_csv(path: Path, header: list[str], rows: list[dict], **options) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        writer = csv.DictWriter(file, header, **options)
        writer.writeheader()
        writer.writerows(rows)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    rows = [
        {"userId": n, "movieId": 2**60, "tag": tag, "timestamp": 7}
        for n, tag in enumerate([*EDGE_CASE_TEXTS, "userId", ""])
    ]
    folder = tmp_path / "tag files"
    header = ["userId", "movieId", "tag", "timestamp"]
    write_csv(folder / "a.csv", header, rows, encoding="utf-8-sig")
    write_csv(folder / "b c.csv", ["", *reversed(header)], rows)
    write_csv(folder / "d.csv", sorted(header), [], quoting=csv.QUOTE_ALL)
    expected = [
        (row["userId"], 2**60, row["tag"] or None, 7) for row in rows for _ in range(2)
    ]
    assert collect_rows(delimited.read_tags_csv(spark, str(folder))) == expected


def test_missing_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "good.csv").write_text("userId,movieId,tag,timestamp\n1,2,a,3\n")
    (tmp_path / "headless.csv").write_text("1,2,a,3\n")
    with pytest.raises(ValueError, match="headless.csv lacks userId"):
        delimited.read_tags_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "line",
    ["x,2,3,4", "1,,3,4", "1,2,good,4", "1,2,3,4.5", "1,2,3", "1,2,3,4,5", "1,2,3,4,"],
)
def test_malformed_rating_line_fails_job_despite_column_pruning(spark, tmp_path, line):
    (tmp_path / "ratings.csv").write_text(f"userId,movieId,rating,timestamp\n{line}\n")
    with pytest.raises(PySparkException, match="malformed"):
        delimited.read_ratings_csv(spark, str(tmp_path / "ratings.csv")).count()


def test_unquoted_comma_fails_job_and_mixed_column_orders_use_one_scan(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b"tag,userId,movieId,timestamp\nok,1,2,3\n")
    )
    (tmp_path / "b.csv").write_text(
        "userId,movieId,tag,timestamp\n1,3,best of,2001,1600000000\n"
    )
    tags = delimited.read_tags_csv(spark, str(tmp_path))
    assert get_physical_plan(tags).count(
        "FileScan csv"
    ) == 1 and "b.csv" not in get_physical_plan(tags)
    with pytest.raises(PySparkException, match="malformed line in .*b.csv"):
        tags.select("movie_id").collect()


def test_unclosed_quote_in_dump_is_read_literally(spark, tmp_path):
    text = 'birthYear\tnconst\tprimaryName\n1\tnm1\t"Open\n2\tnm2\t\\N\n3\tnm3\t NA \n4\tnm4\t\n'
    (tmp_path / "names.tsv.gz").write_bytes(gzip.compress(text.encode()))
    for _ in range(2):
        ingested_tables = ingest_dumps(
            spark, {"name_basics": str(tmp_path / "names.tsv.gz")}, str(tmp_path)
        )
    expected = [("nm1", '"Open'), ("nm2", None), ("nm3", " NA "), ("nm4", None)]
    assert collect_rows(ingested_tables["name_basics"]) == expected


def test_reports_every_json_document_including_empty_files(spark, tmp_path):
    files = {
        "1.json": '{\r\n "tmdb_id": 7, "title": "é"}\n',
        "2.json": '{"tmdb_id": "8", "fetch_status": "not_found"}',
        "3.json": '{"tmdb_id": 9, "cut',
        "4.json": "",
        "notes.txt": "{}",
        "index.json": "{}",
    }
    (folder := tmp_path / "details").mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    assert collect_rows(land_document_files(spark, str(folder), str(tmp_path))) == [
        (1, 7, "ok", True, files["1.json"]),
        (2, 2, "not_found", True, files["2.json"]),
        (3, 3, None, False, files["3.json"]),
        (4, 4, None, False, ""),
    ]
    assert collect_rows(
        StoredTable(spark, f"{tmp_path}/documents").read(), "file_id"
    ) == [(1,), (2,)]


def test_rating_drop_ingestion_is_idempotent(spark, tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "a.csv").write_text(
        "rating,userId,movieId,timestamp\n4,1,2,3\noops\n"
    )
    for _ in range(2):
        ingest_rating_drops(spark, str(tmp_path), f"{tmp_path}/out")
    accepted_df = StoredTable(spark, f"{tmp_path}/out/accepted_ratings").read()
    rejected_df = StoredTable(spark, f"{tmp_path}/out/rejected_lines").read()
    assert collect_rows(accepted_df) == [("a.csv", 2, 1, 2, 4.0, 3)]
    assert collect_rows(rejected_df) == [("a.csv", 3, "bad_width", "oops")]


def test_only_detail_inputs_are_optional(spark, tmp_path):
    raw = RawInputs(spark, str(tmp_path))
    assert raw["detail_documents"].isEmpty() and raw["detail_responses"].isEmpty()
    with pytest.raises(FileNotFoundError, match="movies"):
        raw["movies"]


def test_exported_text_round_trips_exactly(spark, tmp_path):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices('ab ,"\\\r\n\t#\0é', k=rng.randint(1, 6)))
        for _ in range(500)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *random_texts, "long" * 5_000, None]))
    export = CsvExport(spark, f"{tmp_path}/final", "dim_movie")
    export.replace(make_df(spark, "movie_key bigint, title string", rows))
    assert collect_rows(export.read()) == rows


@pytest.mark.parametrize("single_file", [False, True])
def test_export_files_are_globally_sorted(spark, tmp_path, single_file):
    fact = spark.range(3_000).selectExpr(
        "id * 7919 % 3001 AS movie_key", "id % 9 AS month_key"
    )
    export = CsvExport(spark, f"{tmp_path}/final", "fact_movie_month")
    export.replace(fact.limit(5))
    small_splits_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1500",
    }
    with settings(spark, small_splits_conf):
        files = sorted(Path(export.replace(fact, single_file)).glob("*.csv"))
        ranked_rows = collect_rows(export.read_ranked())
    assert (len(files) == 1) == single_file
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    expected = sorted(collect_rows(fact), key=lambda row: row[::-1])
    assert lines == [f"{movie},{month}" for movie, month in expected]
    assert ranked_rows == [(rank, *row) for rank, row in enumerate(expected, start=1)]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "final" / "dim_date").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        CsvExport(spark, f"{tmp_path}/final", "dim_date").replace(
            make_df(spark, "month_key int", [])
        )


def test_adopt_export_conforms_schema_and_reports_key_violations(spark, tmp_path):
    (tmp_path / "fact.csv").write_text(
        "note,tag_count,avg_rating,rating_count,month_key,movie_key\n"
        "a,n/a,3.5,2.0,200001.0,9007199254740993.0\n" + "b,1.0,NaN,n/a,unknown,5\n" * 2
    )
    warehouse = Warehouse(spark, str(tmp_path))
    fact = warehouse.adopt_export("fact_movie_month", str(tmp_path / "fact.csv"))
    assert collect_rows(fact) == [(5, None, 0, None, 1)] * 2 + [
        (2**53 + 1, 200001, 2, 3.5, 0)
    ]
    assert warehouse.reports.latest("reloaded_fact_movie_month") == {
        "rows": 3,
        "duplicate_fact_rows": 1,
        "null_movie_keys": 0,
        "null_month_keys": 2,
    }
