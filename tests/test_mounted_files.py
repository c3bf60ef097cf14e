"""Tasks list and read a mounted directory, returning the same rows as Spark's built-in reader."""

from reelmart.sources.document_files import read_document_files
from tests.support import get_physical_plan, collect_rows


def test_distributed_listing_of_mounted_directory_matches_glob_read(spark, tmp_path):
    # Synthetic data: documents, an empty file, and files that must be ignored.
    files = {file_id: f'{{\r\n"title": "é{file_id}"}}' for file_id in range(1, 20)} | {
        -1: ""
    }
    (folder := tmp_path / "saved détails 100%").mkdir()
    (folder / "99.json").mkdir()
    for name, text in {**files, "_7": "{}", "index": "{}"}.items():
        (folder / f"{name}.json").write_bytes(text.encode())
    mounted_df = read_document_files(spark, str(folder))
    assert "FileScan" not in get_physical_plan(mounted_df)
    assert collect_rows(mounted_df) == sorted(files.items())
    assert collect_rows(read_document_files(spark, f"{tmp_path}/saved*")) == sorted(
        files.items()
    )
