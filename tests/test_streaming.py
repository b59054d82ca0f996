"""Tests that streaming results match batch results regardless of how files arrive and after mid-batch failures."""

from collections import Counter
from datetime import datetime
from itertools import accumulate, count

import pytest
from pyspark.errors import StreamingQueryException

from nightrate.errors import InputError
from nightrate.models.store import load_model
from nightrate.scoring.sql import PREDICT_PRICE_REQUESTS_SQL
from nightrate.sources import files
from nightrate.streaming import sql, tables
from nightrate.streaming.dashboard import PriceRequestsJob, UploadsJob
from nightrate.streaming.jobs import run_stream
from nightrate.streaming.queries import stream_upload_totals
from nightrate.streaming.scrapes import CleanScrapesJob, TopHostsJob
from nightrate.streaming.tables import BatchTable, sum_by
from tests import brute_force, made_up
from tests.helpers import assert_matches_sql, assert_same_rows, scans_of, sql_to_pandas


@pytest.fixture
def run_with_a_stop(spark, dirty_dir, tmp_path, monkeypatch):
    """Stream a table as three files, failing the second micro-batch just before it commits the given output."""

    def run(job_name, table, failing_output):
        rows = made_up.read_rows(dirty_dir, table)
        original_create_file = files.create_file

        def process_available_files():
            stream_dirs = str(tmp_path / "arrivals"), str(tmp_path / "work")
            return run_stream(
                spark,
                job_name,
                *stream_dirs,
                dirty_dir,
                f"{dirty_dir}/raw_listings.parquet",
            )

        def fail_on_commit_marker(session, path, *args):
            if f"/work/{failing_output}/" in path:
                raise OSError("made-up failure")
            original_create_file(session, path, *args)

        made_up.write_rows(tmp_path / "arrivals" / "first.parquet", table, rows[0::3])
        process_available_files()
        made_up.write_rows(tmp_path / "arrivals" / "second.parquet", table, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(files, "create_file", fail_on_commit_marker)
            process_available_files()
        made_up.write_rows(tmp_path / "arrivals" / "third.parquet", table, rows[2::3])
        return process_available_files()

    return run


@pytest.mark.parametrize(
    ("name", "last_output", "statement"),
    [
        ("latest-listings", "listings", sql.STREAM_LATEST_LISTINGS_SQL),
        ("monthly-figures", "result", sql.STREAM_MONTHLY_KPIS_SQL),
        ("top-hosts", "owners", sql.STREAM_TOP_HOSTS_SQL),
        ("top-hosts", "result", sql.STREAM_TOP_HOSTS_SQL),
        ("model-error", "result", sql.STREAM_MODEL_ERROR_SQL),
    ],
    ids=lambda text: text.partition("\n")[0],
)
def test_scrape_jobs_recover_from_failure(
    run_with_a_stop, dirty_dir, name, last_output, statement
):
    result_df = run_with_a_stop(name, "scrape_feed", last_output)
    assert_matches_sql(
        result_df.select(*sql_to_pandas(dirty_dir, statement).columns),
        dirty_dir,
        statement,
    )


def test_records_are_cleaned_or_quarantined_exactly_once(
    spark, run_with_a_stop, dirty_dir, tmp_path
):
    cleaned_df = run_with_a_stop("clean-scrapes", "scrape_feed", "quarantine")
    statement = sql.STREAM_CLEAN_SCRAPES_SQL
    assert_matches_sql(
        cleaned_df.select(*sql_to_pandas(dirty_dir, statement).columns),
        dirty_dir,
        statement,
    )
    quarantine_df = CleanScrapesJob(spark, str(tmp_path / "work")).quarantine.read()
    record_ids_df = cleaned_df.select("record_id").union(
        quarantine_df.select("record_id")
    )
    assert_matches_sql(
        record_ids_df, dirty_dir, "SELECT DISTINCT record_id FROM scrape_feed"
    )


def test_price_requests_are_answered_exactly_once(
    spark, run_with_a_stop, dirty_dir, tmp_path
):
    totals_df = run_with_a_stop("price-requests", "price_requests", "totals")
    assert_matches_sql(totals_df, dirty_dir, sql.STREAM_PRICE_REQUESTS_SQL)
    responses_df = PriceRequestsJob(
        spark, str(tmp_path / "work"), load_model(spark, dirty_dir)
    ).answers.read()
    assert_matches_sql(
        responses_df.drop("requested_at"), dirty_dir, PREDICT_PRICE_REQUESTS_SQL
    )


def test_uploaded_records_are_stored_exactly_once(
    spark, run_with_a_stop, dirty_dir, tmp_path
):
    assert_same_rows(
        run_with_a_stop("uploads", "csv_uploads", "totals"),
        stream_upload_totals(spark, dirty_dir),
    )
    uploads = [brute_force.read_upload(content) for content in made_up.UPLOADED_FILES]
    job = UploadsJob(spark, str(tmp_path / "work"))
    assert job.listings.read().count() == sum(len(upload.records) for upload in uploads)
    assert job.quarantine.read().count() == sum(
        len(upload.malformed) for upload in uploads
    )


def test_compaction_and_batch_replays_preserve_table_contents(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), sum_by("key"), compact_every=2)
    for batch_id in (1, 2, 2, 3, 3):
        table.add(spark.sql(f"SELECT 'a' AS key, {10**batch_id}L AS n"), batch_id)
    assert [table.read(max_batch_id).first().n for max_batch_id in (1, 2, 3)] == [
        10,
        110,
        1110,
    ]
    assert table.unmerged().count() == 2


def test_append_table_uses_tiered_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_every=2)
    for batch_id in range(1, 12):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for max_batch_id, n_files in {7: 3, 8: 1, 11: 3}.items():
        assert sorted(row.id for row in table.read(max_batch_id).collect()) == list(
            range(1, max_batch_id + 1)
        )
        assert len(table.read(max_batch_id).inputFiles()) == n_files


@pytest.fixture
def hand_over(tmp_path):
    """Run a job on a micro-batch that reassigns listings to other hosts, and return the updated ranking."""
    record_ids = count()

    def run(job, host_updates):
        records = [
            {
                "record_id": next(record_ids),
                "id": listing_id,
                "host_id": host_id,
                "scraped_at": datetime(2025, 1, 1),
            }
            for listing_id, host_id in host_updates.items()
        ]
        made_up.write_rows(
            tmp_path / "arrivals" / f"{next(record_ids)}.parquet",
            "scrape_feed",
            records,
        )
        job.start(str(tmp_path / "arrivals")).awaitTermination()
        return sorted(job.result().collect())

    return run


def test_small_batch_avoids_full_scan_of_owner_and_host_state(
    spark, tmp_path, hand_over
):
    job = TopHostsJob(
        spark,
        str(tmp_path / "work"),
        spark.range(200_000).selectExpr("id", "id div 2 AS host_id"),
    )
    hand_over(job, {0: 50_000})
    with scans_of(spark, f"{tmp_path}/work") as scans:
        ranking = hand_over(job, {123_456: 70_000})
    assert [row[:3] for row in ranking[:3]] == [
        (1, 50_000, 3),
        (2, 70_000, 3),
        (3, 1, 2),
    ]
    assert 0 < sum(scans) < 5000


def test_ranking_stays_correct_when_top_candidates_lose_listings(
    spark, tmp_path, hand_over, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PUSHED_KEYS", 20)
    owners = {listing_id: listing_id // 3 for listing_id in range(180)}
    job = TopHostsJob(
        spark,
        str(tmp_path / "work"),
        spark.createDataFrame(owners.items(), ["id", "host_id"]),
        22,
    )
    batches = [
        {500: 59},
        {0: 40, 3: None},
        dict.fromkeys(range(6, 90, 3)),
        {501: 1, 502: 77, 177: 58},
    ]
    for host_updates in batches:
        owners |= host_updates
        counts = Counter(host_id for host_id in owners.values() if host_id is not None)
        top_hosts = sorted(counts, key=lambda host_id: (-counts[host_id], host_id))[:20]
        cumulative_pct = [
            100 * total / counts.total()
            for total in accumulate(map(counts.get, top_hosts))
        ]
        assert_same_rows(
            hand_over(job, host_updates),
            zip(count(1), top_hosts, map(counts.get, top_hosts), cumulative_pct),
        )


def test_price_requests_job_raises_without_model(spark, tmp_path):
    with pytest.raises(InputError, match="needs a model"):
        run_stream(spark, "price-requests", str(tmp_path), str(tmp_path / "work"))
