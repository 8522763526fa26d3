"""What Python workers hold at once and from one step to the next."""

from __future__ import annotations

import base64
import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from tickvault.llm.byte_bpe import _codec
from tickvault.llm.near_dedup import _sketches, near_duplicates


def test_texts_reach_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "bytes": [batch.nbytes]})

    near_duplicates(spark.createDataFrame([(1, "one text")], "doc_id long, text string"))
    ids = spark.range(0, 5000, 1, 1)
    for size, most in ((10, 2000), (10_000, 500)):
        texts = ids.select(F.repeat(F.lit("x"), F.lit(size)).alias("text"))
        got = texts.mapInArrow(sizes, "rows long, bytes long").collect()
        assert sum(row["rows"] for row in got) == 5000
        assert max(row["rows"] for row in got) <= most
        assert max(row["bytes"] for row in got) < 8 << 20


def test_sketching_frees_the_tokenizer_of_an_earlier_step(spark, monkeypatch):
    listing = b"\n".join(base64.b64encode(bytes([byte])) + b" %d" % byte for byte in range(256))
    codec = weakref.ref(_codec(listing))
    assert codec() is _codec(listing)

    sketched = []
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: sketched.append(task))
    _sketches(docs, 5, 48, 6)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [b"one text"]})
    assert [len(made) for made in sketched[0](iter([batch]))] == [1]
    assert codec() is None
