"""Tests for listing and reading poller files on executors, using synthetic file contents."""

from datetime import date

import pytest

from spokehouse.sources import filesystem, listing
from spokehouse.sources.hours import HourRange
from spokehouse.sources.raw import FileDocumentStore
from tests.building import utc_time
from tests.comparing import to_sorted_tuples

FILES = {
    "day=08/hour=09/a b+c%20ü.json": "one",
    "day=08/hour=09/empty.json": "",
    "day=08/hour=09/_SUCCESS": "",
    "day=08/hour=09/.a.json.crc": "checksum",
    "day=08/hour=09/_temporary/part-0.json": "unfinished",
    "day=08/hour=09.old/a.json": "stray",
    "day=09/hour=00/b.json": "three",
}


@pytest.fixture
def area(spark, tmp_path) -> FileDocumentStore:
    for name, text in FILES.items():
        path = tmp_path / "raw files/year=2026/month=02" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return FileDocumentStore(spark, str(tmp_path / "raw files"), by_feed=False)


def test_listing_includes_empty_files_and_ignores_marker_files(area, either_listing):
    month_dir = f"file:{area.path}/year=2026/month=02"
    assert to_sorted_tuples(
        area.read_with_files().select("path", "length", "day", "payload")
    ) == [
        (f"{month_dir}/day=08/hour=09/a b+c%20ü.json", 3, "08", "one"),
        (f"{month_dir}/day=08/hour=09/empty.json", 0, "08", ""),
        (f"{month_dir}/day=09/hour=00/b.json", 5, "09", "three"),
    ]
    assert area.files([HourRange.of_day(date(2026, 2, 8))]).count() == 2
    assert area.files([HourRange(start=utc_time("02-08 10:00"))]).count() == 1
    assert area.read([HourRange.of_day(date(2030, 1, 1))]).count() == 0


def test_driver_lists_directories_and_executors_list_files(area, tmp_path):
    documents_df = area.read()
    (tmp_path / "raw files/year=2026/month=02/day=09/hour=00/later.json").write_text(
        "four"
    )
    assert documents_df.inputFiles() == [] and len(area.folders()) == 2
    assert ("four",) in to_sorted_tuples(documents_df.select("payload"))


def test_large_directory_is_read_by_multiple_tasks_in_small_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "BATCH_BYTES", 10)
    for i in range(200):
        (tmp_path / str(i)).write_text(str(i))
    files_df = listing.list_files(spark, filesystem.matching(spark, str(tmp_path)))
    content_df = listing.with_content(files_df).selectExpr(
        "int(string(content))", "spark_partition_id()"
    )
    values, partition_ids = zip(*content_df.collect())
    assert sorted(values) == list(range(200)) and len(set(partition_ids)) > 1


def test_filesystem_unsupported_by_pyarrow_falls_back_to_spark(tmp_path):
    assert listing.opens_in_tasks(f"file:{tmp_path}")
    assert not listing.opens_in_tasks(f"made-up://cluster{tmp_path}")
