"""Jobs must not lose or double rows when inputs grow, arrive again or come as several files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tessera.plans import admissions
from tessera.plans.common import run_store
from tessera.sources.tables import read_table
from tessera.streaming.shop import run_shop_ingest, shop_ingest, file_messages, shop_publish_stream


def test_feed_that_grows_within_a_batch(spark, tiny):
    store, feed = run_store(spark, "growing"), read_table(spark, tiny, "patient_feed")
    start = datetime(2026, 1, 1)
    admissions.load_patients_in_batches(store, feed.where("_commit_version <= 9"), 20, start)
    grown = admissions.load_patients_in_batches(store, feed, 20, start)
    assert grown.select("patient_id").distinct().count() == admissions.patient_latest_admission(
        spark, tiny).select("patient_id").distinct().count()


def test_folder_of_files_is_published_like_one_file(spark, tiny, tmp_path):
    read_table(spark, tiny, "shop_messages").repartition(3).write.parquet(f"{tmp_path}/shop_messages.parquet")
    one, many = (Counter((r.partition, bytes(r.key or b""), bytes(r.value))
                         for r in shop_publish_stream(spark, root).collect()) for root in (tiny, str(tmp_path)))
    assert one == many and one


def test_redelivery_with_another_date_is_dropped(spark, tmp_path):
    # Made-up messages: one event id, delivered again in a later batch with another event time.
    row = lambda day, offset: (b"s", b'{"event_id":"e","event_time":"2026-03-0%dT10:00:00"}' % day, "t", 0,
                               offset, datetime(2026, 3, day), 0)
    paths = [f"{tmp_path}/{x}" for x in ("events", "quarantine", "superseded")]
    for batch in ([row(2, 7), (b"s", b"", "t", 0, 8, datetime(2026, 3, 2), 0)], [row(1, 3)]):
        spark.createDataFrame(batch, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int").write.mode("append").parquet(
            f"{tmp_path}/source")
        run_shop_ingest(file_messages(spark, f"{tmp_path}/source"), *paths, f"{tmp_path}/checkpoint")
    sink = shop_ingest(*paths)
    assert [r.offset for r in sink.read_events(spark).collect()] == [3]
    assert [r.offset for r in sink.read_quarantine(spark).collect()] == [8]
