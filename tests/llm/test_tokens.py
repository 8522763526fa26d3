"""Token counts and ids against the libraries that define them."""

from __future__ import annotations

import base64
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F

from tickvault.llm.byte_bpe import SPLIT_PATTERN, decoded, encoded
from tickvault.llm.token_counts import runs, token_count

ODD = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "the", " ing", "'s", "́", "é", "7", "²", "!",
       "<|endoftext|>", "漢", "\r\n", "\U0001f600", "\x00", "İ"]


def _file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts() -> list[str | None]:
    chance = random.Random(2)
    mixed = ["".join(chance.choice(ODD) for _ in range(chance.randrange(40))) for _ in range(2000)]
    return [*mixed, None, "", "a" * 30000, "word " * 300_000, " " * 5000]


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file, texts = _file("word_bpe_49k.json"), _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(4)
    got = dict(docs.select("n", token_count(F.col("text"), file)).collect())
    known = Tokenizer.from_file(file).encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert [got[n] for n in range(len(texts))] == [len(one) for one in known]


def test_runs_cut_long_texts_at_blanks():
    texts = ["ab cd " * 50, None, "x" * 90, "", "one two"]
    made = list(runs(texts, limit=40))
    assert all(sum(len(part) for _, part in run) <= 40 + 90 for run in made)
    for row, text in enumerate(texts):
        parts = [part for run in made for own, part in run if own == row]
        assert "".join(parts) == (text or "")
        assert all(part[0] in " \n" for part in parts[1:])


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken

    file, texts = _file("byte_bpe_50k.tiktoken"), _texts()
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(4)
    ids = docs.select("n", "text", encoded(F.col("text"), file).alias("ids"))
    for row in ids.select("*", decoded(F.col("ids"), file).alias("back")).collect():
        assert array("I", row.ids).tolist() == known.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
