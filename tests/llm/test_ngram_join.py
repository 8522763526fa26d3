"""The n-gram join against brute force on made-up texts."""

from __future__ import annotations

import random

import pytest

from tickvault.llm import ngram_join
from tickvault.llm.ngram_join import joined_documents, prefix_length

DOCS = "doc_id long, text string, component string, token int"


def _documents() -> list[tuple]:
    chance = random.Random(6)
    texts = []
    for _ in range(10):
        base = [f"w{chance.randrange(300)}" for _ in range(chance.randrange(30, 160))]
        for _ in range(14):
            words = list(base)
            for _ in range(chance.randrange(5)):
                words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
            texts.append(" ".join(words))
    # A chain: each text is like the next one only.
    texts += [" ".join(f"c{k}" for k in range(5 * n, 5 * n + 100)) for n in range(12)]
    # Many texts that share a long passage and differ in little else.
    shared = " ".join(f"s{k}" for k in range(90))
    texts += [shared + " " + " ".join(f"own{n}x{k}" for k in range(6 + n % 12)) for n in range(40)]
    texts += ["", None, " \n\t ", "one", "ONE", "one two", "a b c d", "A B C D", "É b c", "é b c", "long " * 30000]
    rows = [(n, text, "clash", 1) for n, text in enumerate([*texts, texts[0], texts[0]])]
    return [*rows, rows[3], (None, texts[0], None, None)]


def _set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    width = min(width, len(words))
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) if words else frozenset()


def _expected(rows: list[tuple], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {row[0]: _set(row[1], width) for row in rows if row[0] is not None}
    label = {one: one for one in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {one: low if own == high else own for one, own in label.items()}
    return {one: (len(own), label[one]) for one, own in sets.items()}


@pytest.mark.parametrize(("width", "percent", "comparisons"), [(4, 85, 2), (2, 70, 0)])
def test_components_equal_brute_force(spark, monkeypatch, width, percent, comparisons):
    """Without any comparison beforehand, the exact search alone has to find every link."""
    monkeypatch.setattr("tickvault.llm.ngram_join.COMPARISONS", comparisons)
    rows = _documents()
    found = joined_documents(spark.createDataFrame(rows, DOCS), width, percent).collect()
    assert len(found) == len(rows)
    expected = _expected(rows, width, percent)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == expected[row.doc_id]
    assert len({component for _, component in expected.values()}) < len(expected) - 60


def test_one_text_under_a_repeated_id(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "ab"]
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[0]), (3, texts[1])]
    found = joined_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {1}


def test_token_sets_are_deleted_after_their_step(spark, monkeypatch, tmp_path):
    """Prefixes are gone before the search of full sets starts, and those sets when it is done."""
    monkeypatch.setattr("tickvault.session.checkpoint_root", lambda _: str(tmp_path))

    def with_tokens() -> list[str]:
        folders = [str(folder) for folder in tmp_path.glob("tickvault/ngram_join/*")]
        assert folders
        return [one for one in folders if "array" in spark.read.parquet(one).schema.simpleString()]

    left = []
    for step in ("_sharing_early_tokens", "_similar"):

        def counted(*args, _step=getattr(ngram_join, step)):
            left.append(len(with_tokens()))
            return _step(*args)

        monkeypatch.setattr(ngram_join, step, counted)
    found = joined_documents(spark.createDataFrame(_documents(), DOCS))
    # Compared in buckets: prefixes and full sets.  Searched: none yet.  Compared again: full sets.
    assert left == [2, 0, 1]
    assert with_tokens() == []
    assert found.count() == len(_documents())


def test_empty_table(spark):
    assert joined_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_prefixes_fit_their_sets():
    assert all(1 <= prefix_length(size, percent) <= size for size in range(1, 500) for percent in (70, 85, 100))
