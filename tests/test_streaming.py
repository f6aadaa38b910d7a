import os

import pytest
from pyspark.sql import functions as F

from draftlake.session import work_path
from draftlake.streaming import batch as B
from draftlake.streaming import jobs as J
from draftlake.streaming.landing import LandingBatchWriter, read_output, run_landing_stream
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name,key", [("normalize_matches", ["match_id", "participant_id"]),
                                      ("quarantine_payloads", ["payload_id"])])
def test_payload_views_match_reference_sql(spark, sf001, duck001, name, key):
    got = getattr(B, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(B, f"{name.upper()}_SQL")).df()
    assert len(want) > 0
    assert_same_rows(got, want, key)


@pytest.mark.parametrize("name,key", [("ingest_match_stream", ["match_id"]),
                                      ("stream_champion_counts", ["champion_id"]),
                                      ("stream_hourly_arrivals", ["window_start"]),
                                      ("stream_score_drafts", ["match_id"])])
def test_stream_jobs_match_reference_sql(spark, sf001, duck001, name, key):
    got = getattr(J, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(J, f"{name.upper()}_SQL")).df()
    assert len(want) > 0
    assert_same_rows(got, want, key)


def _landing_files(spark, sf001, folder):
    """Split the landed payloads into two files by arrival time, as two deliveries."""
    payloads = spark.read.parquet(f"{sf001}/match_payloads.parquet")
    cut = payloads.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = payloads.where(F.col("received_at") < cut)
    late = payloads.where(F.col("received_at") >= cut)
    return early, late


def test_restart_and_replay_add_nothing(spark, sf001):
    land = work_path(spark, "landing-test")
    out = work_path(spark, "landing-out")
    matches = spark.read.parquet(f"{sf001}/matches.parquet").select("match_id")
    early, late = _landing_files(spark, sf001, land)
    early.coalesce(1).write.parquet(f"{land}/part-a")
    run_landing_stream(spark, f"{land}/part-a", out, matches, glob="*.parquet")
    first_count = read_output(spark, out, "matches").count()
    # A restart with nothing new changes nothing.
    run_landing_stream(spark, f"{land}/part-a", out, matches, glob="*.parquet")
    assert read_output(spark, out, "matches").count() == first_count
    # Replaying the committed batch rewrites its own folder and adds nothing.
    LandingBatchWriter(out, matches)(early, 0)
    assert read_output(spark, out, "matches").count() == first_count
    events_before = read_output(spark, out, "match_events").count()
    LandingBatchWriter(out, matches)(early, 0)
    assert read_output(spark, out, "match_events").count() == events_before
    # New files after a restart are picked up; together they equal the whole-table result.
    late.coalesce(1).write.mode("append").parquet(f"{land}/part-a")
    run_landing_stream(spark, f"{land}/part-a", out, matches, glob="*.parquet")
    got = read_output(spark, out, "matches").select("match_id")
    whole = J.ingest_match_stream_job(spark, sf001).select("match_id")
    assert got.count() == got.distinct().count()
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    assert os.path.isdir(f"{out}/_checkpoint".replace("file:", ""))


def test_stateful_hourly_counts_survive_a_restart(spark, sf001):
    from draftlake.streaming.landing import hourly_arrivals, run_arrival_counts
    land = work_path(spark, "arrivals-land")
    out = work_path(spark, "arrivals-out")
    early, late = _landing_files(spark, sf001, land)
    early.coalesce(1).write.parquet(land)
    run_arrival_counts(spark, land, f"{out}/counts", f"{out}/_checkpoint", glob="*.parquet")
    late.coalesce(1).write.mode("append").parquet(land)
    run_arrival_counts(spark, land, f"{out}/counts", f"{out}/_checkpoint", glob="*.parquet")
    got = spark.read.parquet(f"{out}/counts")
    whole = hourly_arrivals(spark.read.parquet(f"{sf001}/match_payloads.parquet")
                            .withColumn("is_new", F.lit(False))).select("window_start", "lines")
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
