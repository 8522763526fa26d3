"""Shards, neighbours, archives and pseudonyms on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tickvault.llm.nearest import nearest
from tickvault.llm.pii import permuted, pseudonymised
from tickvault.llm.shards import sharded
from tickvault.llm.warc import CHUNK_BYTES, read_archives, write_archives


def test_shards_have_nearly_equal_bytes_and_gapless_slots(spark):
    chance = random.Random(4)
    rows = [(chance.randrange(900) if n % 5 else None, "x" * chance.randrange(300), 7) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = sharded(docs, F.length("text") + 16, ["doc_id", "text"], shards=8).collect()
    assert sorted((row.doc_id or -1, row.text) for row in found) == sorted((row[0] or -1, row[1]) for row in rows)
    sizes = [sum(len(row.text) + 16 for row in found if row.shard == shard) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1000
    for shard in range(8):
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharded(docs.limit(0), F.length("text"), ["doc_id"], shards=8).count() == 0


def test_neighbours_reach_the_recall_and_have_exact_scores(spark):
    made = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32).astype(float)
    made[:200] = made[0]
    rows = [(n, vector.tolist(), n) for n, vector in enumerate(made)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [1.0], 0), (None, [1.0] * 16, 0)]
    vectors = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>, rank int")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 21))
        assert [(-row.score, row.vec_id) for row in own] == sorted((-row.score, row.vec_id) for row in own)
        scores = made @ made[query]
        assert np.allclose([row.score for row in own], [scores[row.vec_id] for row in own], rtol=1e-12)
        best = [one for one in np.lexsort((np.arange(1500), -np.round(scores, 9))) if one != query][:20]
        hits += len({row.vec_id for row in own} & set(best))
    assert hits >= 0.9 * 75 * 20
    few = vectors.where("vec_id < 4")
    assert nearest(few, few).count() == 12
    assert nearest(few.limit(0), few).count() == 0


def test_archives_give_every_payload_back(spark):
    long = "\n".join(f"line {n} é" for n in range(40000))
    pages = [(1, "http://a/\r\nX: 1", long), (2, None, long), (3, "http://c", "short\r\n\r\n"), (4, "http://d", "short\r\n\r\n"),
             (5, "http://e", None), (6, "http://f", ""), (7, "http://g", "y" * 3 * CHUNK_BYTES), (None, "http://h", "\n\n")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    chunks = read_archives(spark, folder).orderBy("record_id", "chunk").collect()
    for page_id, _, html in pages:
        own = [row for row in chunks if row.record_id == f"<urn:page:{'' if page_id is None else page_id}>"]
        payload = (html or "").encode()
        assert [row.chunk for row in own] == list(range(len(own)))
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert [row.last for row in own] == [False] * (len(own) - 1) + [True]
        if page_id == 1:
            assert (own[0].record_type, own[0].refers_to) == ("revisit", "<urn:page:2>")
        else:
            assert own[0].record_type == "response"
            assert b"".join(bytes(row.content) for row in own) == payload
    assert sum(row.record_id == "<urn:page:2>" for row in chunks) > 5


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    # Made-up personal data.
    texts = ["card 4111111111111111 and 4111 1111 1111 1111, not 4111111111111112", "call +1 (052) 555-0934",
             "mail a.b@mail1.example.com.", "host 10.20.30.40 v1.2.3", "born 1999-12-31 or 31.12.1999", 'token = "04dbebab91ab85aa"',
             "nothing: 12 = 12", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = [row.new for row in rows.select("n", pseudonymised(F.col("text")).alias("new")).orderBy("n").collect()]
    card, spaced, invalid = re.fullmatch(r"card (\d{16}) and ([\d ]{19}), not (\d{16})", got[0]).groups()
    assert card == spaced.replace(" ", "") != "4111111111111111"
    assert invalid == "4111111111111112"
    assert sum(int(c) if n % 2 == 0 else sum(map(int, str(2 * int(c)))) for n, c in enumerate(card[::-1])) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", got[1]) and got[1] != texts[1]
    assert "example" not in got[2] and got[2].endswith("@mail.invalid.")
    assert re.fullmatch(r"host (\d+\.){3}\d+ v1\.2\.3", got[3]) and got[3] != texts[3]
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", got[4]).groups()
    assert got[4].endswith(f" {day}.{month}.{year}") and year != "1999"
    assert re.fullmatch(r'token = "[0-9a-f]{16}"', got[5]) and got[5] != texts[5]
    assert got[6:] == texts[6:]


def test_the_permutation_hits_every_value_once(spark):
    values = spark.range(30 * 7).select(permuted(F.col("id"), F.lit(30), F.lit(7), "key").alias("new"))
    assert sorted(row.new for row in values.collect()) == list(range(210))


def test_a_mail_address_may_have_very_many_labels(spark):
    # A made-up address.
    address = "someone@" + "a." * 200_000 + "example"
    text = spark.createDataFrame([(f"write to {address} soon",)], "text string").select(pseudonymised(F.col("text"))).first()[0]
    assert text.startswith("write to u") and text.endswith("@mail.invalid soon") and len(text) < 60
