"""Tests for ingesting listing CSV files from external tools. The malformed files are synthetic."""

import random
import statistics
from pathlib import Path

import pytest

from nightrate.errors import MalformedFileError
from nightrate.preparation import queries
from nightrate.preparation.jobs import preprocess
from nightrate.preparation.loading import load_folder
from nightrate.sources.csv_files import read_file_records
from nightrate.sources.publishing import current_version
from nightrate.sources.tables import read_listings
from nightrate.sources.uploads import field_at
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, scans_of, session_settings

VALID_FILES = {
    "first.csv": 'id,price,accommodates,maximum_nights\n1,"$1,200.00",4,30\n2,$80.00\n',
    "other order + 100%.csv": "﻿accommodates,instant,id,price\r\n2,True,3,$300.00\r\n",
}
MALFORMED_FILES = {
    "long.csv": "id,price,accommodates\n4,$50.00,1\n\n5,$1,200.00,4\n",
    "open.csv": 'id,price\n6,"$50.00\n7,$60.00\n',
    "ids.csv": "price,id\n$10.00,8\n$20.00,x9\n$30.00,\n£40.00,10\n",
    "empty.csv": "",
}


def write_csv_folder(parent, contents):
    (parent / "files").mkdir()
    for name, content in contents.items():
        (parent / "files" / name).write_bytes(content.encode())
    return str(parent / "files")


def collect_with_file_names(df):
    return [(Path(row[0]).name, *row[1:]) for row in df.collect()]


def expected_report(content):
    (header, is_header_closed), *records = brute_force.parse_csv_records(content) or [
        ([], False)
    ]
    errors = {
        "unclosed_quote": [
            record_no
            for record_no, (_, is_closed) in enumerate(records, 1)
            if not is_closed
        ],
        "too_many_fields": [
            record_no
            for record_no, (fields, _) in enumerate(records, 1)
            if len(fields) > len(header)
        ],
    }
    if not is_header_closed or "price" not in header:
        return "no_price_column" if is_header_closed else "no_header", None, 0, 0, None
    for status, record_numbers in errors.items():
        if record_numbers:
            return status, record_numbers[0], 0, 0, None
    rows = [
        dict(reversed(list(zip(header, fields, strict=False)))) for fields, _ in records
    ]
    valid_id_rows = [
        row for row in rows if brute_force.parse_integer(row.get("id"), 64) is not None
    ]
    prices = [
        price
        for row in valid_id_rows
        if (price := brute_force.price(row.get("price")) or 0) > 0
    ]
    return (
        "loaded",
        None,
        len(rows),
        len(prices),
        statistics.fmean(prices) if prices else None,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir", "empty_dir"])
def test_load_report_for_uploaded_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    uploads = made_up.read_rows(data_dir, "csv_uploads")
    expected = [(row["upload_id"], *expected_report(row["content"])) for row in uploads]
    assert_same_rows(queries.load_listing_files(spark, data_dir), expected)


def test_folder_load_matches_upload_report(spark, small_dir, tmp_path):
    contents = [
        *made_up.UPLOADED_FILES,
        *(row["content"] for row in made_up.read_rows(small_dir, "csv_uploads")),
    ]
    contents = {f"{i}.csv": content or "" for i, content in enumerate(contents)}
    report = load_folder(
        spark, write_csv_folder(tmp_path, contents), str(tmp_path / "out")
    )
    expected = [(name, *expected_report(content)) for name, content in contents.items()]
    assert_same_rows(collect_with_file_names(report), expected)
    assert preprocess(
        spark, str(tmp_path / "out"), str(tmp_path / "table")
    ).count() == sum(row[4] for row in expected)


def test_parses_records_across_input_split_boundaries(spark, tmp_path):
    rng = random.Random(8)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "\\", " ", "7", "é"]
    contents = {
        f"{i}.csv": "a,b\n" + "".join(rng.choices(tokens, k=1500)) + "\n"
        for i in range(3)
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records = read_file_records(spark, write_csv_folder(tmp_path, contents))
    complete_records = records.filter("problem IS DISTINCT FROM 'unclosed_quote'")
    result = complete_records.withColumn("first", field_at(0)).selectExpr(
        "file", "record_no", "size(fields)", "first"
    )
    expected = [
        (name, record_no, len(fields), fields[0] or None)
        for name, content in contents.items()
        for record_no, (fields, is_closed) in enumerate(
            brute_force.parse_csv_records(content)
        )
        if is_closed
    ]
    assert_same_rows(collect_with_file_names(result), expected)


def test_scans_once_with_per_file_headers_and_reports_malformed_records(
    spark, tmp_path
):
    folder = write_csv_folder(tmp_path, VALID_FILES | MALFORMED_FILES)
    out = str(tmp_path / "out")
    with scans_of(spark, folder) as scans:
        result = preprocess(spark, folder, out, input_format="csv")
    assert len(scans) == 1
    expected = [(1, 30, None), (2, None, None), (3, None, True), (8, None, None)]
    assert_same_rows(result.select("id", "maximum_nights", "instant"), expected)
    assert result.filter("id = 3").first().price == 300
    assert sorted(
        collect_with_file_names(
            spark.read.parquet(f"{current_version(spark, out)}/malformed")
        )
    ) == [
        ("empty.csv", None, "no_header"),
        ("ids.csv", 2, "unreadable_id"),
        ("ids.csv", 3, "unreadable_id"),
        ("long.csv", 2, "too_many_fields"),
        ("open.csv", 1, "unclosed_quote"),
    ]


def test_load_cleans_listings_and_quarantines_unparseable_records(spark, tmp_path):
    bathroom_files = {
        "raw.csv": "id,price,bathrooms_text,name\n20,$5,1.5 baths,x",
        "clean.csv": "id,price,bathrooms\n21,6,2.0",
    }
    out = str(tmp_path / "out")
    load_folder(
        spark,
        write_csv_folder(tmp_path, VALID_FILES | MALFORMED_FILES | bathroom_files),
        out,
    )
    listings = read_listings(spark, out)
    assert "name" not in listings.columns
    assert sorted(
        listings.select("id", "price", "accommodates", "bathrooms").collect()
    ) == [
        (1, 1200, 4, None),
        (2, 80, None, None),
        (3, 300, 2, None),
        (8, 10, None, None),
        (20, 5, None, 1.5),
        (21, 6, None, 2),
    ]
    quarantine = spark.read.parquet(f"{current_version(spark, out)}/quarantine").select(
        "record_no", "reason"
    )
    assert_same_rows(
        quarantine,
        [(2, "unreadable_id"), (3, "unreadable_id"), (4, "unreadable_price")],
    )


@pytest.mark.parametrize(
    ("job", "name", "message"),
    [
        (load_folder, "long.csv", "long.csv, record 2: too_many_fields"),
        (load_folder, "ids.csv", "ids.csv, record 2: unreadable_id"),
        (preprocess, "long.csv", "long.csv, record 2: too_many_fields"),
    ],
)
def test_strict_mode_reports_error_and_does_not_publish(
    spark, tmp_path, job, name, message
):
    with pytest.raises(MalformedFileError, match=message):
        job(
            spark,
            f"{write_csv_folder(tmp_path, MALFORMED_FILES)}/{name}",
            str(tmp_path / "out"),
            strict=True,
        )
    assert current_version(spark, str(tmp_path / "out")) is None


def test_jobs_without_quarantine_reject_malformed_files(spark, tmp_path):
    with pytest.raises(MalformedFileError, match="open.csv, record 1: unclosed_quote"):
        read_listings(spark, f"{write_csv_folder(tmp_path, MALFORMED_FILES)}/open.csv")
