import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from emberline.jobs.archive import DetectionArchive
from emberline.jobs.monthly_risk import MonthlyRiskCounts
from emberline.models.zones import Zones
from emberline.plans import sql
from emberline.plans.catalog import QUERIES
from emberline.schema import FOREST_FEATURES, ZONE_NAMES
from emberline.sources.tables import read_table
from emberline.sources.updatable import KeyedTable
from tests.brute_force import sq_distances
from tests.support import assert_matches_sql, connect_duckdb, rows


@pytest.fixture
def listed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "detections")


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "detection_feed")


@pytest.mark.concurrent
def test_merge_writes_only_upserted_rows_and_is_idempotent(spark, medium_dir, tmp_path):
    archive = DetectionArchive(spark, str(tmp_path))
    feed_df = read_table(spark, medium_dir, "detection_feed")
    archive.create(read_table(spark, medium_dir, "detections"))
    files_before = set(tmp_path.rglob("*.parquet"))
    updates_df = feed_df.where("delivery_id % 20 = 0")
    for _ in range(2):
        archive.merge(updates_df)
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        assert rows_written == updates_df.select("detection_id").distinct().count()


@pytest.mark.concurrent
def test_create_archive_reads_each_source_row_once(spark, listed, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_reads(detection_id):
        read_count.add(1)
        return detection_id

    DetectionArchive(spark, str(tmp_path)).create(
        listed.withColumn("detection_id", count_reads("detection_id"))
    )
    assert read_count.value == listed.count()


@pytest.mark.concurrent
@pytest.mark.parametrize("kind", ["awkward", "hollow", "empty"])
def test_create_archive_deduplicates_rows_including_nulls(
    spark, folders, tmp_path, kind
):
    archive = DetectionArchive(spark, str(tmp_path))
    detections_df = read_table(spark, folders[kind], "detections")
    archive.create(detections_df.union(detections_df))
    assert rows(archive.read().select(detections_df.columns)) == rows(
        detections_df.distinct()
    )


@pytest.mark.parametrize("rows_written", [3, 10**6])
def test_interrupted_merge_can_be_retried(
    spark, awkward_dir, listed, feed, tmp_path, monkeypatch, rows_written
):
    archive = DetectionArchive(spark, str(tmp_path))
    archive.create(listed)
    original_write = KeyedTable._write
    rows_before = rows(archive.read())

    def write_then_fail(self, df):
        original_write(self, df.limit(rows_written))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_write", write_then_fail)
        archive.merge(feed)
    assert rows(archive.read()) == rows_before
    for _ in range(2):
        archive.merge(feed)
        assert_matches_sql(
            archive.read().drop("received_at"), "merge_feed_into_archive", awkward_dir
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("first", ["day(received_at) > 5", "day(received_at) <= 5"])
def test_merge_result_is_independent_of_feed_order(
    spark, awkward_dir, listed, feed, tmp_path, first
):
    archive = DetectionArchive(spark, str(tmp_path))
    archive.create(listed)
    archive.merge(feed.where(first))
    archive.merge(feed.where(f"NOT {first}"))
    assert_matches_sql(
        archive.read().drop("received_at"), "merge_feed_into_archive", awkward_dir
    )


@pytest.mark.concurrent
def test_monthly_counts_update_incrementally_and_idempotently(
    spark, awkward_dir, listed, feed, tmp_path
):
    counts = MonthlyRiskCounts(spark, str(tmp_path))
    counts.create(listed)
    for batch_df in (feed.where("delivery_id < 500"), feed.where("delivery_id >= 400")):
        counts.apply(batch_df, listed)
    files_before = set(tmp_path.glob("counts/rows/*/*/*"))
    counts.apply(feed, listed)
    assert set(tmp_path.glob("counts/rows/*/*/*")) == files_before
    assert_matches_sql(counts.read(), "refresh_monthly_risk", awkward_dir)

    counts.create(listed)
    counts.apply(feed.limit(0), listed)
    assert counts.read().where("n_after <> n_before").isEmpty()


@pytest.mark.concurrent
def test_scores_feed_with_saved_models(spark, small_dir, trained_run):
    scored_pdf = (
        QUERIES["score_feed_with_saved_models"](spark, small_dir)
        .toPandas()
        .set_index("detection_id")
        .sort_index()
    )
    statement = sql.load_statement("prepare_feed_with_archive_fit")
    prepared_pdf = (
        connect_duckdb(small_dir)
        .sql(statement)
        .df()
        .set_index("detection_id")
        .sort_index()
    )
    assert scored_pdf.nivel_risco.equals(prepared_pdf.nivel_risco)
    assert scored_pdf.scorable.equals(
        prepared_pdf[list(FOREST_FEATURES)].notna().all(axis=1)
    )
    assert scored_pdf.scorable.equals(scored_pdf.prediction.notna())
    assert (scored_pdf.prediction == scored_pdf.nivel_risco)[
        scored_pdf.scorable
    ].mean() >= 0.95

    zone_model = Zones.load(spark, trained_run.model("zones"))
    nearest_zones = sq_distances(
        prepared_pdf[zone_model.features].to_numpy(),
        np.array(list(zone_model.centres.values())),
    ).argmin(axis=1)
    assert scored_pdf.zone_name.tolist() == [ZONE_NAMES[zone] for zone in nearest_zones]
