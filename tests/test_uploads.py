"""Tests for CSV uploads against a character-by-character reference parser. The malformed files are synthetic."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from operator import itemgetter

import numpy as np
import pytest

from nightrate.dashboard import jobs, queries
from nightrate.dashboard.upload_pages import UploadPages
from nightrate.functions.dates import MONTH_NAMES
from nightrate.sources.data_folder import DataFolder
from nightrate.sources.publishing import current_version
from nightrate.streaming.queries import stream_upload_totals
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def garbled_dir(tmp_path_factory):
    """Generate fuzzed uploads from random sequences of tokens that are significant to the CSV dialect."""
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "7",
        "a",
        "\x85",
        "\u2028",
        "price",
    ]
    headers = [
        "",
        "description,price\n",
        'room_type,"description"\r\n',
        "description\n",
    ]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(30)))
        for _ in range(3000)
    ]
    uploaded_at = datetime(2025, 1, 1)
    uploads = [
        {"upload_id": i, "uploaded_at": uploaded_at, "content": content}
        for i, content in enumerate(contents)
    ]
    return made_up.write_folder(tmp_path_factory.mktemp("garbled"), csv_uploads=uploads)


@pytest.fixture(params=["sample_dir", "dirty_dir", "garbled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    uploads = made_up.read_rows(data_dir, "csv_uploads")
    return {
        row["upload_id"]: brute_force.read_upload(row["content"]) for row in uploads
    }


def prices(records):
    return [
        price
        for record in records
        if (price := brute_force.price(record.get("price"))) is not None
    ]


def month(record):
    scrape_date = brute_force.parse_date(record.get("last_scraped"))
    return scrape_date and MONTH_NAMES[scrape_date.month - 1]


def count_values(values):
    return sorted(Counter(filter(None, values)).items())


def with_room_types(file):
    """Derive a missing room_type column from its one-hot columns, if any, as the dashboard does."""
    one_hot_cols = [name for name in file.header if name.startswith("room_type_")]
    if "room_type" in file.header or not one_hot_cols:
        return file

    def decode_room_type(record):
        categories = [
            name.removeprefix("room_type_")
            for name in one_hot_cols
            if record[name] in ("True", "1")
        ]
        return [*categories, "Entire home/apt"][0]

    records = {
        i: record | {"room_type": decode_room_type(record)}
        for i, record in file.records.items()
    }
    return file._replace(header=[*file.header, "room_type"], records=records)


@pytest.fixture
def viewed(files):
    return {upload_id: with_room_types(file) for upload_id, file in files.items()}


def test_ingested_records(spark, data_dir, files):
    expected = [
        (
            upload_id,
            record_no,
            brute_force.parse_integer(record.get("id"), 64),
            brute_force.price(record.get("price")),
            month(record),
            record.get("neighbourhood_cleansed"),
            record.get("room_type"),
            brute_force.parse_integer(record.get("accommodates"), 32),
            brute_force.parse_integer(record.get("availability_365"), 32),
            record.get("description"),
        )
        for upload_id, file in files.items()
        for record_no, record in file.records.items()
    ]
    assert_same_rows(queries.ingest_uploads(spark, data_dir), expected)


def test_ingest_quarantines_malformed_records_and_drops_target_leakage_columns(
    spark, data_dir, files, tmp_path
):
    listings_df = jobs.ingest(spark, f"{data_dir}/csv_uploads.parquet", str(tmp_path))
    quarantine_df = spark.read.parquet(
        f"{current_version(spark, str(tmp_path))}/quarantine"
    )
    malformed = [
        (upload_id, record_no)
        for upload_id, file in files.items()
        for record_no in file.malformed
    ]
    assert_same_rows(quarantine_df.select("upload_id", "record_no"), malformed)
    assert not [
        name
        for row in listings_df.collect()
        for name in row.other_fields
        if "price" in name.lower()
    ]


def test_upload_inspection(spark, data_dir, files):
    def inspect_file(file):
        columns = set(file.header)
        raw_prices = [record.get("price") for record in file.records.values()]
        is_numeric = all(
            brute_force.is_plain_decimal(text) for text in raw_prices if text
        )
        return (
            len(file.header),
            len(file.records),
            len(file.malformed),
            "absent" if "price" not in columns else "numeric" if is_numeric else "text",
            sum(name != "price" and "price" in name.lower() for name in file.header),
            {"price", "room_type"} <= columns,
            {"last_scraped", "availability_365"} <= columns,
            {"price", "accommodates"} <= columns,
        )

    expected = [(upload_id, *inspect_file(file)) for upload_id, file in files.items()]
    assert_same_rows(queries.upload_inspection(spark, data_dir), expected)


def test_upload_kpis(spark, data_dir, files):
    def compute_kpis(file):
        amounts = prices(file.records.values())
        boroughs = {
            record.get("neighbourhood_cleansed") for record in file.records.values()
        } - {None}
        averages = (
            (statistics.median(amounts), statistics.fmean(amounts))
            if amounts
            else (None, None)
        )
        return (
            len(file.records),
            *averages,
            len(boroughs) if "neighbourhood_cleansed" in file.header else None,
        )

    expected = [(upload_id, *compute_kpis(file)) for upload_id, file in files.items()]
    assert_same_rows(queries.upload_kpis(spark, data_dir), expected)


def test_rebuilds_room_type_from_one_hot_columns(spark, data_dir, files):
    expected = []
    for upload_id, file in files.items():
        one_hot_cols = [
            name for name in dict.fromkeys(file.header) if name.startswith("room_type_")
        ]
        if "room_type" in file.header or not one_hot_cols:
            continue
        for record_no, record in file.records.items():
            active_cols = [
                name for name in one_hot_cols if record[name] in ("True", "1")
            ]
            room_type = (
                active_cols[0].removeprefix("room_type_")
                if active_cols
                else "Entire home/apt"
            )
            expected.append((upload_id, record_no, room_type, len(active_cols)))
    assert_same_rows(queries.rebuild_room_type(spark, data_dir), expected)


def test_filter_options(spark, data_dir, viewed):
    facets = {
        "borough": lambda record: record.get("neighbourhood_cleansed"),
        "month": month,
        "room_type": lambda record: record.get("room_type"),
    }
    expected = [
        (
            upload_id,
            facet,
            option,
            position,
            MONTH_NAMES.index(option) + 1 if facet == "month" else None,
            n,
        )
        for upload_id, file in viewed.items()
        for facet, get_value in facets.items()
        for position, (option, n) in enumerate(
            count_values(map(get_value, file.records.values())), start=1
        )
    ]
    assert_same_rows(queries.upload_filter_options(spark, data_dir), expected)


def test_room_type_box_plots(spark, data_dir, viewed):
    def compute_box_stats(amounts):
        if not amounts:
            return [None] * 5
        q1, median, q3 = np.quantile(amounts, [0.25, 0.5, 0.75]).tolist()
        inliers = [
            amount
            for amount in amounts
            if q1 - 1.5 * (q3 - q1) <= amount <= q3 + 1.5 * (q3 - q1)
        ]
        return q1, median, q3, min(q1, *inliers), max(q3, *inliers)

    expected = []
    for upload_id, file in viewed.items():
        if "price" not in file.header:
            continue
        counts = Counter(
            record["room_type"]
            for record in file.records.values()
            if record.get("room_type")
        )
        for position, room_type in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name)), start=1
        ):
            amounts = prices(
                record
                for record in file.records.values()
                if record["room_type"] == room_type
            )
            expected.append(
                (
                    upload_id,
                    room_type,
                    position,
                    counts[room_type],
                    *compute_box_stats(amounts),
                )
            )
    assert_same_rows(queries.upload_room_type_boxes(spark, data_dir), expected)


def test_upload_report(spark, data_dir, files):
    expected = []
    for upload_id, file in files.items():
        has_availability = {"last_scraped", "availability_365"} <= set(file.header)
        for month_no, name in enumerate(
            MONTH_NAMES if has_availability else (), start=1
        ):
            raw_days = [
                record.get("availability_365")
                for record in file.records.values()
                if month(record) == name
            ]
            days = [
                number
                for text in raw_days
                if (number := brute_force.parse_integer(text, 32)) is not None
            ]
            expected.append(
                (
                    upload_id,
                    "availability",
                    month_no,
                    None,
                    None,
                    float(np.median(days)) if days else None,
                )
            )
        if amounts := prices(file.records.values()):
            margin = 0.5 * (min(amounts) == max(amounts))
            lo, hi = min(amounts) - margin, max(amounts) + margin
            counts = Counter(
                min(int(50 * (amount - lo) / (hi - lo)), 49) for amount in amounts
            )
            edges = np.linspace(lo, hi, 51).tolist()
            expected += [
                (upload_id, "price", i + 1, edges[i], edges[i + 1], float(counts[i]))
                for i in range(50)
            ]
    assert_same_rows(queries.upload_report(spark, data_dir), expected)


def test_exports_dashboard_for_every_upload_and_saved_filter(
    spark, data_dir, viewed, tmp_path
):
    facets = {
        "boroughs": ("neighbourhood_cleansed", itemgetter("neighbourhood_cleansed")),
        "months": ("last_scraped", month),
        "room_types": ("room_type", itemgetter("room_type")),
    }

    def compute_page_metrics(file, saved_filter):
        records, has_columns = list(file.records.values()), set(file.header).issuperset
        for facet, (column, get_value) in facets.items():
            if saved_filter[facet] and has_columns([column]):
                records = [
                    record
                    for record in records
                    if get_value(record) in set(saved_filter[facet]) - {None}
                ]
        amounts = np.array(prices(records))
        averages = (
            (float(np.median(amounts)), float(amounts.mean()))
            if len(amounts)
            else (None, None)
        )
        boroughs = count_values(
            record.get("neighbourhood_cleansed") for record in records
        )
        room_types = count_values(
            record["room_type"]
            for record in records
            if has_columns(["price", "room_type"])
        )
        has_kde = len(set(amounts)) > 1
        return (
            len(file.records),
            len(records),
            *averages,
            len(boroughs) if has_columns(["neighbourhood_cleansed"]) else None,
            len(room_types),
            max(room_types, key=itemgetter(1), default=[None])[0],
            len(records) if has_columns(["price", "accommodates"]) else 0,
            (
                brute_force.kde_1d(
                    amounts, np.linspace(min(amounts), max(amounts), 200)
                ).max()
                if has_kde
                else None
            ),
        )

    saved_filters = {
        row["filter_id"]: row for row in made_up.read_rows(data_dir, "saved_filters")
    }
    paths = (
        f"{data_dir}/csv_uploads.parquet",
        f"{data_dir}/saved_filters.parquet",
        str(tmp_path),
    )
    rows = sorted(jobs.export_upload_pages(spark, *paths).collect())
    assert [row[:2] for row in rows] == sorted(product(viewed, saved_filters))
    for row in rows:
        *metrics, peak_density = compute_page_metrics(
            viewed[row.upload_id], saved_filters[row.filter_id]
        )
        assert list(row[2:-1]) == pytest.approx(metrics)
        assert row.peak_density == (
            peak_density and pytest.approx(peak_density, rel=0.01)
        )
    n_with_availability = sum(
        {"last_scraped", "availability_365"} <= set(file.header)
        for file in viewed.values()
    )
    n_priced = sum(row.mean_price is not None for row in rows)
    for chart, n_rows in {
        "availability": 12 * n_with_availability * len(saved_filters),
        "histogram": 50 * n_priced,
    }.items():
        assert (
            spark.read.parquet(
                f"{current_version(spark, str(tmp_path))}/{chart}"
            ).count()
            == n_rows
        )


@pytest.mark.parametrize(
    "chart", ["histogram", "density", "box", "availability", "scatter"]
)
def test_charts_shuffle_only_by_upload_id(spark, dirty_dir, chart):
    data = DataFolder(spark, dirty_dir)
    plan = physical_plan(UploadPages(data.uploads(), data.filters()).charts()[chart]())
    shuffles = re.findall(r"\bExchange (.*)", plan)
    assert {key for shuffle in shuffles for key in re.findall(r"(\w+)#", shuffle)} == {
        "upload_id"
    }


def test_streaming_daily_upload_totals(spark, data_dir, files):
    files_by_day = defaultdict(list)
    for row in made_up.read_rows(data_dir, "csv_uploads"):
        files_by_day[row["uploaded_at"].date()].append(files[row["upload_id"]])
    expected = []
    for day, daily_files in files_by_day.items():
        records = [record for file in daily_files for record in file.records.values()]
        n_malformed = sum(len(file.malformed) for file in daily_files)
        amounts = [p for p in prices(records) if p > 0]
        mean_price = statistics.fmean(amounts) if amounts else None
        expected.append(
            (day, len(daily_files), len(records), n_malformed, len(amounts), mean_price)
        )
    assert_same_rows(stream_upload_totals(spark, data_dir), expected)
