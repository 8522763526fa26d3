"""Near-duplicates and benchmark items against brute force on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickvault.llm.decontaminate import contained_items, without_benchmark_items
from tickvault.llm.near_dedup import near_duplicates, one_of_each_group, sketch

DOCS = "doc_id long, text string, component_id string, shingle int"


def _edited(words: list[str], times: int, chance: random.Random) -> list[str]:
    words = list(words)
    for _ in range(times):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return words


def _documents() -> list[tuple]:
    chance = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{chance.randrange(400)}" for _ in range(chance.randrange(20, 120))]
        rows += [" ".join(_edited(base, chance.randrange(8), chance)) for _ in range(12)]
    shared = " ".join(f"s{k}" for k in range(60))
    rows += [shared + " " + " ".join(f"own{n}x{k}" for k in range(12 + n % 9)) for n in range(40)]
    rows += ["", None, "  \n ", "one", "ONE", "one two", "ÉA b c", "éa b c", rows[0], rows[0], "long " * 30000]
    rows = [(n, text, "clash", 1) for n, text in enumerate(rows)]
    return [*rows, rows[3], (None, rows[0][1], None, None)]


def _set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    width = min(width, len(words))
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) if words else frozenset()


def _expected(rows: list[tuple], width: int) -> dict[int, int]:
    sets = {row[0]: _set(row[1], width) for row in rows if row[0] is not None}
    label = {one: one for one in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {one: low if own == high else own for one, own in label.items()}
    return label


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    rows = _documents()
    found = near_duplicates(spark.createDataFrame(rows, DOCS), words=width).collect()
    assert len(found) == len(rows)
    expected = _expected(rows, width)
    assert len(set(expected.values())) < len(expected) - 20
    for row in found:
        assert row.component_id == (None if row.doc_id is None else expected[row.doc_id])
        assert row.kept == (row.doc_id is None or row.doc_id == row.component_id)


def test_one_document_of_each_group_stays(spark):
    rows = _documents()
    kept = one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    ids = [row.doc_id for row in kept if row.doc_id is not None]
    assert sorted(ids) == sorted(set(_expected(rows, 5).values()))
    assert len(kept) == len(ids) + 1
    assert one_of_each_group(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_no_text_is_lost_under_a_repeated_id(spark):
    texts = [" ".join(f"{name}{k}" for k in range(20)) for name in "abc"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], DOCS)
    kept = [row.text for row in one_of_each_group(spark, docs, "").collect() if row.doc_id is not None]
    assert sorted(kept) == texts


def test_sketches_agree_as_often_as_sets_overlap():
    chance = np.random.default_rng(3)
    values = chance.integers(1, 2**63, 1500).astype(np.uint64)
    a, b = sketch(values[:1200], 2048), sketch(values[300:], 2048)
    assert abs(np.mean(a == b) - 900 / 1500) < 0.06
    assert len(sketch(values[:1], 288)) == 288
    assert (sketch(values[:1], 288) < np.iinfo(np.uint64).max).all()


def test_contained_items_equal_brute_force(spark):
    chance = random.Random(9)
    items = [[f"q{chance.randrange(300)}" for _ in range(chance.randrange(5, 60))] for _ in range(40)]
    docs = []
    for n in range(80):
        inside = _edited(items[n % 40], n % 4, chance)
        around = [f"z{chance.randrange(500)}" for _ in range(chance.randrange(400))]
        docs.append((n, "\n".join([*around[:100], *inside, *around[100:]]).upper(), "clash", 1))
    docs += [(82, "one four SHORT words here two", None, None), (83, "four short words", None, None), (84, "Four short words here", None, None)]
    docs += [(80, None, None, None), (81, "", None, None), (None, " ".join(items[0]), None, None), docs[0]]
    benchmark = [(n, ", ".join(item)) for n, item in enumerate(items)] + [(90, "Four, short words: here"), (91, None), (92, "?"), (None, "a b c d e f")]
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.contained for row in contained_items(*frames).collect()}
    expected = {(82, 90): 1.0, (84, 90): 1.0}
    for doc_id, text, *_ in docs:
        held = _set(text, 5)
        for item_id, item in enumerate(items):
            own = _set(" ".join(item), 5)
            if doc_id is not None and 100 * len(own & held) >= 80 * len(own):
                expected[doc_id, item_id] = len(own & held) / len(own)
    assert found == pytest.approx(expected)
    assert len(found) > 20


def test_clean_documents_stay(spark, sf0001):
    docs = spark.createDataFrame([(1, "clean words that no test item holds at all", "x", 1), (None, None, "x", 2)], DOCS)
    assert without_benchmark_items(spark, docs, sf0001).count() == 2
