"""Air-quality alerts against a plain walk through each location's readings, whatever the order of landing."""

import random
from itertools import groupby

import pytest

from skyledger.session import fresh_path
from skyledger.streaming import alerts

from tests.test_readings import LANDED, body, landed

HOUR = 3600


def air_body(epoch, index, pm):
    """A made-up reading with the given air quality."""
    text = body(9, last_updated_epoch=epoch)
    return text.replace('"us-epa-index": 1', f'"us-epa-index": {"null" if index is None else index}').replace('"pm2_5": 1.5', f'"pm2_5": {pm}')


def expected(documents):
    """Alerts of (doc_id, location, minute fetched, epoch, index, pm2.5) rows, worked out one by one."""
    first = {}
    for doc, place, minute, epoch, index, pm in sorted(documents, key=lambda d: (d[2], d[0])):
        first.setdefault((place, epoch), (index, pm))
    found = set()
    for place in {p for p, _ in first}:
        readings = [(e, *first[p, e]) for p, e in sorted(first) if p == place and first[p, e][0] is not None]
        runs = [(bad, list(run)) for bad, run in groupby(readings, key=lambda r: r[1] >= alerts.UNHEALTHY)]
        for i, (bad, run) in enumerate(runs):
            if bad:
                cleared = runs[i + 1][1][0][0] if i + 1 < len(runs) else None
                found.add((place, run[0][0], run[-1][0], cleared, len(run), max(r[1] for r in run), max(r[2] for r in run)))
    return found


def land(spark, documents, files):
    folder = fresh_path(spark, "landing")
    for i in range(files):
        rows = [(doc, place, minute, air_body(epoch, index, pm)) for doc, place, minute, epoch, index, pm in documents[i::files]]
        landed(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
    return folder


def run(spark, folder, **given):
    out = fresh_path(spark, "alerts")
    for _ in range(2):  # a second start finds nothing new
        alerts.stream_alerts(spark, folder, f"{out}/table", f"{out}/checkpoint", **given).awaitTermination()
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_landing_order_gives_the_same_alerts(spark, seed):
    chance = random.Random(seed)
    documents = [(i, chance.randint(1, 3), chance.randint(0, 59), chance.randint(0, 40) * 5 * HOUR, chance.choice([None, 1, 3, 4, 5, 6, 6]),
                  float(chance.randint(1, 90))) for i in range(120)]
    folder = land(spark, documents, 5)
    found = alerts.read_alerts(spark, f"{run(spark, folder, max_files=2)}/table").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(documents)


def test_late_readings_join_split_and_withdraw_alerts(spark):
    out, folder = fresh_path(spark, "alerts"), fresh_path(spark, "landing")
    spark.createDataFrame([], LANDED).write.parquet(folder)

    def after(*documents):
        landed(spark, *((d, 1, minute, air_body(h * HOUR, index, 1.0)) for d, minute, h, index in documents)).write.mode("append").parquet(folder)
        alerts.stream_alerts(spark, folder, f"{out}/table", f"{out}/checkpoint").awaitTermination()
        return sorted((r.started_epoch // HOUR, r.last_epoch // HOUR, r.cleared_epoch and r.cleared_epoch // HOUR, r.readings)
                      for r in alerts.read_alerts(spark, f"{out}/table").collect())

    assert after((1, 30, 10, 5), (2, 30, 60, 4), (3, 30, 90, 1)) == [(10, 60, 90, 2)]  # across two midnights
    assert after((4, 40, 30, 2)) == [(10, 10, 30, 1), (60, 60, 90, 1)]
    assert after((5, 20, 30, 6)) == [(10, 60, 90, 3)]  # an earlier fetch of the reading that had split them
    assert after((6, 10, 10, None), (7, 50, 95, 4)) == [(30, 60, 90, 2), (95, 95, None, 1)]


def test_a_replayed_batch_changes_nothing(spark):
    documents = [(i, 1, 0, i * 7 * HOUR, 4 + i % 2 if i % 5 else 1, float(i)) for i in range(30)]
    folder = land(spark, documents, 3)
    out = run(spark, folder, max_files=1)
    # a new checkpoint forgets what was done, so every batch is written again over the stored ones
    alerts.stream_alerts(spark, folder, f"{out}/table", f"{out}/again", max_files=1).awaitTermination()
    found = alerts.read_alerts(spark, f"{out}/table").collect()
    assert {tuple(r) for r in found} == expected(documents) and len(found) == len(expected(documents))
