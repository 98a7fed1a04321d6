"""Feeds stored as folders, replaced inputs and changed settings."""

import dataclasses

import pytest

from donorcast.config import DEFAULT_PARAMS
from donorcast.plans import quality
from donorcast.plans.campaign import CampaignRun
from donorcast.sources.storage import new_version
from donorcast.streaming import jobs

from helpers import compare_sql, sf_dir


def test_streams_read_folders_of_part_files(spark, tmp_path):
    source = sf_dir("sf0.001")
    for table in ("acts", "actions"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    compare_sql(jobs.acts_stream_ingest(spark, str(tmp_path)), source, quality.ACTS_VERSION_MERGE_SQL, ["id"])
    compare_sql(jobs.actions_stream_ingest(spark, str(tmp_path)), source, quality.ACTIONS_DEDUP_MERGE_SQL, ["id"])


def test_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.read_feed(spark, str(tmp_path), "acts")


def test_replaced_input_starts_afresh(spark, tmp_path):
    acts = spark.read.parquet(f"{sf_dir('sf0.001')}/acts.parquet").dropDuplicates(["id"])
    for table in ("contacts", "assignment2", "actions"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    for keep in ("id % 2 = 0", "id % 2 = 1"):
        acts.where(keep).write.mode("overwrite").parquet(f"{tmp_path}/acts.parquet")
        assert quality.acts_version_merge(spark, str(tmp_path)).count() == acts.where(keep).count()


def test_campaign_settings_have_their_own_folders(spark, tmp_path):
    first = CampaignRun(spark, sf_dir("sf0.001"), DEFAULT_PARAMS, str(tmp_path))
    again = CampaignRun(spark, sf_dir("sf0.001"), DEFAULT_PARAMS, str(tmp_path))
    dearer = CampaignRun(spark, sf_dir("sf0.001"), dataclasses.replace(DEFAULT_PARAMS, cost=1e6), str(tmp_path))
    assert first.out_dir == again.out_dir != dearer.out_dir


def test_versions_sort_in_order():
    names = [new_version("x") for _ in range(1000)]
    assert names == sorted(set(names))
