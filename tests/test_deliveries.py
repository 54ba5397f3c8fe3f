"""Silent sources, with fetches made up for the test."""

import datetime as dt

from shelfstar.sinks.warehouse import Warehouse
from shelfstar.streaming import deliveries

SCHEMA = "object_id long, source_name string, fetched_at timestamp_ntz, http_status int"


def at(day, hour=9):
    return dt.datetime(2024, 6, day, hour)


def day(number):
    return dt.date(2024, 6, number)


def test_silences_are_reported_once_while_they_last(spark, tmp_path):
    manifest = spark.createDataFrame([("a", True), ("b", True), ("never", True), ("off", False)], "source_name string, enabled boolean")
    wh = Warehouse.fresh(spark, "deliveries")
    arrivals, raised = str(tmp_path / "arrivals"), []

    def arrive(*rows):
        numbered = [(n, *row) for n, row in enumerate(rows)]
        spark.createDataFrame(numbered, SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        alerts = deliveries.watch_deliveries(wh, arrivals, SCHEMA, manifest, str(tmp_path / "checkpoint"))
        found = {(r.source_name, r.silent_from.day): r.noticed_on.day for r in alerts.collect()}
        assert alerts.count() == len(found)
        raised.append(found)
        return sorted(tuple(r) for r in deliveries.silences(wh, manifest).collect())

    arrive(("a", at(2), 200), ("a", at(2, 11), 204), ("b", at(2), 500), ("off", at(1), 200), ("b", None, 200))
    assert raised[-1] == {("a", 1): 2, ("b", 1): 2, ("never", 1): 2}
    arrive(("b", at(3), 200), ("a", at(4), 404), ("off", at(5), 200))
    assert raised[-1] == {("a", 1): 2, ("b", 1): 2, ("never", 1): 2, ("a", 3): 5, ("b", 4): 5}
    last = arrive(("a", at(6), 200), ("off", at(7), 503), ("unlisted", at(7), 200))
    assert raised[-1] == {("a", 1): 2, ("b", 1): 2, ("never", 1): 2, ("a", 3): 5, ("b", 4): 5}
    assert last == [
        ("a", day(1), day(1), 1, None),
        ("a", day(3), day(5), 3, at(2, 11)),
        ("a", day(7), day(7), 1, at(6)),
        ("b", day(1), day(2), 2, None),
        ("b", day(4), day(7), 4, at(3)),
        ("never", day(1), day(7), 7, None),
    ]


def test_nothing_fetched_is_no_silence(spark):
    wh = Warehouse.fresh(spark, "no_deliveries")
    wh.write_partition(deliveries.DAYS_TABLE, deliveries.fetch_days(spark.createDataFrame([], SCHEMA)), "batch_id", "1")
    manifest = spark.createDataFrame([("a", True)], "source_name string, enabled boolean")
    assert deliveries.silences(wh, manifest).count() == 0
