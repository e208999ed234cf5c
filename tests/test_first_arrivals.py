"""First arrivals against earlier batches, old ids among new ones included."""

from __future__ import annotations

from panelfx.session import work_dir
from panelfx.sources.tables import TXN_SCHEMA
from panelfx.streaming.feed import write_batch
from panelfx.streaming.first_arrival import first_arrival_writer, id_ranges, without_seen


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "txn_id long")


def test_one_old_id_adds_only_its_own_range(spark):
    ranges = id_ranges(_ids(spark, [5, *range(1_000_000, 1_001_000)]))
    assert ranges[0] == (5, 5) and sum(hi - lo + 1 for lo, hi in ranges) == 1001
    assert id_ranges(_ids(spark, [])) == []
    ends = [-(2**63), -1, 0, 2**63 - 1]
    found = id_ranges(_ids(spark, ends))
    assert all(any(lo <= i <= hi for lo, hi in found) for i in ends)


def test_ids_of_earlier_batches_are_dropped(spark):
    tables = [work_dir(spark, "test_first_arrivals") for _ in range(2)]
    written = {0: [*range(0, 50)], 1: [*range(5000, 5050), 7], 2: [*range(9000, 9050)]}
    for batch, ids in written.items():
        write_batch(_ids(spark, ids), tables[batch % 2], batch)
    now = [3, 60, *range(5040, 5060), *range(9000, 9010)]
    for batch in range(4):
        seen = {i for b, ids in written.items() if b < batch for i in ids}
        assert sorted(r.txn_id for r in without_seen(_ids(spark, now), batch, tables).collect()) == [i for i in now if i not in seen]


def test_a_batch_is_handed_on_without_being_kept_in_memory(spark):
    handed = []
    landed = spark.createDataFrame([{"txn_id": i} for i in (1, 1, 2)], TXN_SCHEMA)
    first_arrival_writer([work_dir(spark, "test_first_arrivals")], lambda rows, batch_id: handed.append(
        (sorted(r.txn_id for r in rows.collect()), rows.storageLevel.useMemory)))(landed, 0)
    assert handed == [([1, 2], False)]
