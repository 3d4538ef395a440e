"""Streaming jobs: the final tables equal the batch results, and a stopped job
resumed from its checkpoint neither loses nor double counts a row."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfstat.plans import ingest, streams
from shelfstat.sources.schemas import CATALOG_TEXT, USER_REVIEWS
from shelfstat.streaming import catalog, changelog, reviews
from shelfstat.streaming.changelog import append_batch, read_changelog
from shelfstat.streaming.runner import StreamLocations
from tests.oracle import assert_same
from tests.test_catalog_text import with_entries

CASES = [
    ("reviewer_profile_stream", streams.reviewer_profile_stream, streams.REVIEWER_PROFILE_STREAM_SQL),
    ("product_ratings_stream", streams.product_ratings_stream, streams.PRODUCT_RATINGS_STREAM_SQL),
    ("reviews_without_product_stream", streams.reviews_without_product_stream,
     streams.REVIEWS_WITHOUT_PRODUCT_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-9)


def _sorted_rows(df):
    return sorted(with_entries(df).collect(), key=lambda r: r["asin"])


def test_decode_stream_equals_batch(spark, data_dir):
    streamed = streams.decode_catalog_text_stream(spark, data_dir)
    batch = ingest.decode_catalog_text(spark, data_dir)
    assert streamed.columns == batch.columns
    assert _sorted_rows(streamed) == _sorted_rows(batch)


def _split_into_files(spark, table, schema, parts):
    """Write the table as ``parts`` files, one append each, in a new folder."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.schema(schema).parquet(table)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    chunks = [df.where(bucket == i) for i in range(parts)]
    return src, chunks


def _append(chunk, src):
    chunk.coalesce(1).write.mode("append").parquet(src)


def test_reviewer_profile_resumes_without_loss_or_double_count(spark, sf001):
    src, chunks = _split_into_files(spark, f"{sf001}/user_reviews.parquet", USER_REVIEWS, 4)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    for chunk in chunks[:2]:
        _append(chunk, src)
    reviews.run_reviewer_profile_stream(spark, src, loc, max_files_per_trigger=1)
    partial = reviews.reviewer_profile_table(spark, loc).count()
    for chunk in chunks[2:]:
        _append(chunk, src)
    reviews.run_reviewer_profile_stream(spark, src, loc, max_files_per_trigger=1)
    reviews.run_reviewer_profile_stream(spark, src, loc, max_files_per_trigger=1)
    final = reviews.reviewer_profile_table(spark, loc)
    assert 0 < partial <= final.count()
    assert_same(final, streams.REVIEWER_PROFILE_STREAM_SQL, sf001, rel=1e-9)


def test_replayed_batch_changes_nothing(spark, sf001):
    src, chunks = _split_into_files(spark, f"{sf001}/user_reviews.parquet", USER_REVIEWS, 2)
    for chunk in chunks:
        _append(chunk, src)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    reviews.run_reviewer_profile_stream(spark, src, loc, max_files_per_trigger=1)
    changes = read_changelog(spark, loc.output, reviews.PROFILE_STATE)
    last = changes.agg(F.max("batch_id")).first()[0]
    # A replay after a failure appends the same batch's rows a second time.
    again = changes.where(F.col("batch_id") == last).drop("batch_id")
    append_batch(loc.output, ["reviewerID"])(spark.createDataFrame(again.collect(), reviews.PROFILE_STATE), last)
    assert_same(reviews.reviewer_profile_table(spark, loc), streams.REVIEWER_PROFILE_STREAM_SQL, sf001, rel=1e-9)


def test_snapshots_take_the_place_of_old_batches(spark, sf001, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    src, chunks = _split_into_files(spark, f"{sf001}/user_reviews.parquet", USER_REVIEWS, 5)
    for chunk in chunks:
        _append(chunk, src)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    reviews.run_reviewer_profile_stream(spark, src, loc, max_files_per_trigger=1)
    # A snapshot that was cut off: it has rows, but was never named as finished.
    spark.createDataFrame([("nobody", 9)], "reviewerID string, batch_id long").write.parquet(f"{loc.output}/snapshots/5-part")
    changes = read_changelog(spark, loc.output, reviews.PROFILE_STATE)
    assert {row["batch_id"] for row in changes.select("batch_id").distinct().collect()} == {3, 4}
    assert not any("batch_id=3" in name or "batch_id=0" in name for name in
                   (row[0] for row in changes.select(F.input_file_name()).distinct().collect()))
    assert_same(reviews.reviewer_profile_table(spark, loc), streams.REVIEWER_PROFILE_STREAM_SQL, sf001, rel=1e-9)
    changelog.take_snapshot(spark, loc.output, reviews.PROFILE_STATE, ["reviewerID"], 4)
    assert_same(reviews.reviewer_profile_table(spark, loc), streams.REVIEWER_PROFILE_STREAM_SQL, sf001, rel=1e-9)


def test_product_ratings_and_flags_resume(spark, sf001):
    products = spark.read.parquet(f"{sf001}/product_catalog.parquet")
    src, chunks = _split_into_files(spark, f"{sf001}/user_reviews.parquet", USER_REVIEWS, 3)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    ratings = StreamLocations(checkpoint=f"{scratch}/ck1", output=f"{scratch}/ratings")
    flags = StreamLocations(checkpoint=f"{scratch}/ck2", output=f"{scratch}/flags")
    for i, chunk in enumerate(chunks):
        _append(chunk, src)
        reviews.run_product_ratings_stream(spark, src, ratings, max_files_per_trigger=1)
        reviews.run_reviews_without_product_stream(spark, src, products, flags, max_files_per_trigger=1)
    reviews.run_reviews_without_product_stream(spark, src, products, flags)
    assert_same(reviews.product_ratings_table(spark, products, ratings), streams.PRODUCT_RATINGS_STREAM_SQL, sf001)
    assert_same(reviews.flagged_reviews_table(spark, flags), streams.REVIEWS_WITHOUT_PRODUCT_STREAM_SQL, sf001)


def test_flags_survive_attempts_that_were_cut_off(spark, sf001):
    products = spark.read.parquet(f"{sf001}/product_catalog.parquet")
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/flags")
    source = f"{sf001}/user_reviews.parquet"
    flagged = reviews.flag_unknown_products(spark.read.schema(USER_REVIEWS).parquet(source), products)

    def leave_part(attempt):
        """One row of the first batch, as if the driver had died while the files were moved into place."""
        part = flagged.limit(1).withColumns({"batch_id": F.lit(0).cast("bigint"), "attempt": F.lit(attempt)})
        part.write.mode("append").parquet(loc.output)

    leave_part("0" * 20)
    reviews.run_reviews_without_product_stream(spark, source, products, loc)
    assert flagged.count() > 1
    assert_same(reviews.flagged_reviews_table(spark, loc), streams.REVIEWS_WITHOUT_PRODUCT_STREAM_SQL, sf001)
    leave_part("9" * 20)
    assert_same(reviews.flagged_reviews_table(spark, loc), streams.REVIEWS_WITHOUT_PRODUCT_STREAM_SQL, sf001)


def test_decode_stream_upserts_copies(spark, odd):
    src, chunks = _split_into_files(spark, f"{odd}/catalog_text.parquet", CATALOG_TEXT, 3)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    for chunk in chunks:
        _append(chunk, src)
        catalog.run_decode_catalog_text_stream(spark, src, loc, max_files_per_trigger=1)
    # Every exported copy once more, as if the whole export were delivered again.
    for chunk in chunks:
        _append(chunk, src)
    catalog.run_decode_catalog_text_stream(spark, src, loc)
    typed = catalog.typed_catalog_table(spark, loc)
    quarantine = catalog.quarantine_table(spark, loc)
    batch_typed, batch_quarantine = ingest.decode_and_write(spark, odd)
    assert typed.count() == typed.select("asin").distinct().count()
    assert _sorted_rows(typed) == _sorted_rows(batch_typed)
    assert sorted(quarantine.collect()) == sorted(batch_quarantine.collect())


def test_continuous_run_then_resume(spark, sf001):
    from shelfstat.streaming.runner import start_continuous

    src, chunks = _split_into_files(spark, f"{sf001}/user_reviews.parquet", USER_REVIEWS, 2)
    _append(chunks[0], src)
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    loc = StreamLocations(checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    query = start_continuous(reviews.reviewer_profile_writer(spark, src, loc), loc, "1 second")
    query.processAllAvailable()
    query.stop()
    _append(chunks[1], src)
    reviews.run_reviewer_profile_stream(spark, src, loc)
    assert_same(reviews.reviewer_profile_table(spark, loc), streams.REVIEWER_PROFILE_STREAM_SQL, sf001, rel=1e-9)
