"""Token store: exact round trips, direct access and odd rows."""

import functools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsift.llm import token_store as ts
from jobsift.llm.queries import tokenizer_file


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_pack_round_trip_and_direct_access(n):
    ids = np.random.default_rng(n).choice([0, 5, 255, 256, 65535, 65536, 2**32 - 1], n)
    levels = ts.pack(ids)
    assert ts.unpack(levels).tolist() == ids.tolist()
    assert [ts.token_at(levels, i) for i in range(n)] == ids.tolist()


@functools.cache
def tokenizer(special_as_text=False):
    plain = Tokenizer.from_file(tokenizer_file())
    if special_as_text:
        plain.encode_special_tokens = True
    return plain


def plain_ids(text, special_as_text=False):
    return tokenizer(special_as_text).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("special_as_text", [False, True])
def test_words_encode_as_whole_texts(special_as_text):
    encoder = ts.Encoder(open(tokenizer_file(), encoding="utf-8").read(), special_as_text, remember=500)
    rng = random.Random(3)
    alphabet = ["a", "b ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "7", "!", "'s", "<|endoftext|>",
                "\u3000", "\u2009", "數", "\r\n", "word", " the"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain_ids(text, special_as_text), repr(text)


def test_store_holds_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ts, "SEGMENT_TOKENS", 50)
    texts = {4: "ab cd", 1: None, 9: "", 7: "one two " * 3000, 3: " x\n\ny "}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(4, "ab cd", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, part string")
    path = str(tmp_path / "store")
    ts.write_tokens(df, path, tokenizer_file())
    start, want, flat = 0, [], []
    for i in [1, 3, 4, 4, 7, 9]:
        ids = plain_ids(texts[i] or "") + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        flat += ids
    got = sorted(map(tuple, ts.document_tokens(spark, path).collect()), key=lambda r: r[1])
    assert got == want
    for at in (0, 1, 5, len(flat) // 2, len(flat) - 1):
        assert ts.token(spark, path, at) == flat[at]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    ts.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file())
    assert ts.document_tokens(spark, path).collect() == []


def test_special_tokens_are_encoded_as_the_tokenizer_does():
    encoder = ts.Encoder(open(tokenizer_file(), encoding="utf-8").read())
    [ids] = encoder.encode(["so  <|endoftext|> it ends"])
    assert ids.tolist() == plain_ids("so  <|endoftext|> it ends") and len(ids) < 8


def test_a_new_word_does_not_repeat_the_lookups_of_its_text():
    class Counting(ts.KnownWords):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    encoder = ts.Encoder(open(tokenizer_file(), encoding="utf-8").read())
    encoder.known = Counting()
    text = " ".join(["known"] * 1000)
    list(encoder.encode([text]))
    encoder.known.asked = 0
    ids, = encoder.encode([f"{text} unheard-of {text} unheard-of"])
    assert ids.tolist() == plain_ids(f"{text} unheard-of {text} unheard-of")
    assert encoder.known.asked < 2100
