"""Tests for CSV export: source scans and round-tripping of edge-case rows. All listings are synthetic."""

import pytest

from nightrate.errors import InputError
from nightrate.preparation.jobs import export_csv
from nightrate.sources import tables
from nightrate.sources.data_folder import DataFolder
from nightrate.sources.publishing import current_version
from tests import made_up
from tests.helpers import assert_same_rows, scans_of


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_scans_source_once(spark, dirty_dir, out):
    path = DataFolder(spark, dirty_dir).listings_path
    with scans_of(spark, path) as scans:
        export_csv(spark, path, out).collect()
    assert scans == [400]


def test_does_not_publish_on_row_count_mismatch(spark, dirty_dir, out, monkeypatch):
    read_csv = tables.read_csv
    monkeypatch.setattr(tables, "read_csv", lambda *args: read_csv(*args).limit(399))
    with pytest.raises(InputError, match="wrote 400 listings as CSV but read 399 back"):
        export_csv(spark, DataFolder(spark, dirty_dir).listings_path, out)
    assert current_version(spark, out) is None


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, ' a,"b"\r\nc\\'),
            (2, "nan"),
            (2, "nan"),
            (2, None),
            (3, ""),
            (None, "no id"),
            (None, None),
        ],
    ],
    ids=["empty", "nulls and repeats"],
)
def test_edge_case_rows_round_trip(spark, tmp_path, out, rows):
    path = made_up.write_rows(
        tmp_path / "in.parquet",
        "raw_listings",
        [{"id": listing_id, "name": name} for listing_id, name in rows],
    )
    assert_same_rows(
        export_csv(spark, path, out).select("id", "name"),
        [(listing_id, name or None) for listing_id, name in rows],
    )
    assert export_csv(spark, out, str(tmp_path / "again")).count() == len(rows)


@pytest.mark.parametrize(
    ("records", "expected"), [("", []), ('1,"two\nlines"\n', [(1, "two\nlines")])]
)
def test_accepts_external_csv_input(spark, tmp_path, out, records, expected):
    (tmp_path / "in.csv").write_text(f"id,name\n{records}")
    assert export_csv(spark, str(tmp_path / "in.csv"), out).collect() == expected
