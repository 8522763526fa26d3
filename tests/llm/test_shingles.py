"""Word hashes and shingles against splitting the text."""

from __future__ import annotations

from tickvault.llm.shingles import shingle_hashes, word_hashes

#: Made up: case, every white-space byte, other alphabets, swapped letters, words longer than a span.
TEXT = "\tThe the  ab ba\r\naab\vaba\fÉté été x y ".encode() + b"Z" * 40_000 + b" " + b"z" * 40_000 + b" ab ba" * 9_000


def test_equal_words_alone_have_equal_hashes():
    words, hashes = TEXT.lower().split(), word_hashes(TEXT).tolist()
    assert len(words) == len(hashes)
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_shingles_are_the_distinct_runs_of_words():
    words = TEXT.lower().split()
    assert len(shingle_hashes(TEXT, 2)) == len(set(zip(words, words[1:])))
    assert len(shingle_hashes(b"one two", 5)) == 1
    assert len(shingle_hashes(None, 2)) == len(shingle_hashes(b" \n", 2)) == 0
