"""BPE encoding and decoding against the tokenizer library, on made-up texts."""

import os

import numpy as np
import pytest
import tiktoken

from quarry.llm import byte_pairs
from quarry.llm.byte_pairs import PATTERN, Encoder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up():
    rng = np.random.default_rng(6)
    letters = list("etaoinshrdlu") + list("éß日本語한🙂'́ \n\t-=7\x00 　")
    texts = ["".join(rng.choice(letters, int(rng.integers(1, 400)))) for _ in range(150)]
    runs = ["a" * 3001, "ab" * 300 + "a", "=" * 5000, " " * 999 + "x", "\n" * 40, "ha" * 77, "".join(rng.choice(list("etaoin"), 700))]
    newer = "".join(chr(code) for code in sorted(byte_pairs.stand_ins())[:50])
    return [*texts, *runs, f"a{newer}b 1{newer}", "<|endoftext|> it's WE'LL", "", None, texts[0]]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = made_up()
    docs = spark.createDataFrame([(k, text, "x", None) for k, text in enumerate(texts)], "doc_id long, text string, ids string, id long")
    found = {row["doc_id"]: row for row in decode(encode(docs.repartition(3), ranks), ranks).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k]["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(found[k]["decoded"]) == (text or "").encode()


def test_small_queries_and_forgotten_words_change_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "QUERY_ROWS", 50)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 10)
    encoder = Encoder(ranks, PATTERN, byte_pairs.stand_ins())
    texts = [text or "" for text in made_up()[:40]]
    for part in (texts[:20], texts[20:], texts):
        assert encoder.encode(part).to_pylist() == [library.encode_ordinary(text) for text in part]


def test_any_cut_of_the_ids_decodes(spark, ranks):
    ids = [ranks[b"\xe6"], None, 10**9, ranks[b"a"]]
    tokens = spark.createDataFrame([(1, ids), (2, []), (3, None)], "doc_id long, ids array<int>")
    assert {row["doc_id"]: bytes(row["decoded"]) for row in decode(tokens, ranks).collect()} == {1: b"\xe6a", 2: b"", 3: b""}


def test_empty_table(spark, ranks):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0
