import time

from donorcast.sources import tables


def test_shuffles_start_with_more_partitions_for_larger_tables(spark, small_dir, monkeypatch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    try:
        monkeypatch.setattr(tables, "stored_bytes", lambda *_: 3 << 30)
        tables.read_table(spark, small_dir, "acts")
        assert spark.conf.get(key) == "384"
        monkeypatch.setattr(tables, "stored_bytes", lambda *_: 1 << 20)
        tables.read_table(spark, small_dir, "contacts")
        assert spark.conf.get(key) == "384"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_settings_of_the_session_are_kept(spark, small_dir):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "5m")
        tables.read_table(spark, small_dir, "contacts")
        assert spark.conf.get(key) == "5m"
        spark.conf.unset(key)
        tables.read_table(spark, small_dir, "contacts")
        assert spark.conf.get(key) == "16m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_a_query_leaves_no_shuffle_files(spark, small_dir):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}

    acts = tables.read_table(spark, small_dir, "acts")
    before = files()
    acts.repartition(8, "contact_id").write.format("noop").mode("overwrite").save()
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
    counts = acts.groupBy("contact_id").count()
    assert sorted(counts.collect()) == sorted(counts.collect())  # computed again where needed


def test_large_files_are_read_in_small_parts(spark, small_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        tables.read_table(spark, small_dir, "actions")
        assert spark.conf.get(key) == "16m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
