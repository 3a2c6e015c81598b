"""Blocks of documents hold a bounded number of bytes, however long the texts are."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

from tallymart.llm.common import whole_blocks


def test_blocks_are_cut_by_bytes(spark):
    texts = ["x" * n for n in (0, 0, 1, 1, 5, 30, 100, 9, 1, 1, 100)] + ["é"] * 40 + [""]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartitionByRange(3, "id").sortWithinPartitions("id")

    def numbered(batches):
        for number, rows in whole_blocks(batches, 20):
            yield pa.RecordBatch.from_pydict({"block": [number] * len(rows), "id": rows["id"].to_pylist()})

    found = {}
    for batch in (1, 7, 10000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found[batch] = sorted(map(tuple, df.mapInArrow(numbered, "block long, id long").collect()), key=lambda r: r[1])
    assert found[1] == found[7] == found[10000]
    assert [i for _, i in found[1]] == list(range(len(texts)))
    blocks = defaultdict(list)
    for number, i in found[1]:
        blocks[number].append(len(texts[i].encode()))
    assert all(sum(sizes[:-1]) < 20 for sizes in blocks.values())
