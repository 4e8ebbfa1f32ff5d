"""Byte-pair coding and prefix counts against the tokenizers library."""

import hashlib
import os
import random
import struct
import sys

import pytest
from tokenizers import Tokenizer

from retailflow.llm.bpe import BytePairCoder, Remembered, decode_ids, encode_texts, encoding_digests, split_pieces, tokenizer_definition
from retailflow.llm.token_counts import PrefixCounter, prefix_counts, token_budget

# Made-up texts that exercise the splitting rules.
TEXTS = [
    "", " ", "   ", "a", "They're here, we'll see  two  spaces\n\n  and\ttabs ", "x\n \n y", "naïve façade — “quoted” ½ ² Ⅷ",
    "hi!<|endoftext|>  again<|endoftext|><|endoftext|>", "<|endof", "日本語のテキスト 123", "🙂🙂 👩‍👩‍👧", "a" * 3000, " " * 500 + "b",
    "=" * 300, "THE\x1c\x1dEND\x85\xa0z", "''re 'r 'v'll", "Ᲊ՘ new letters", "е́ Привет мир",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def random_texts(n, seed=3):
    rng = random.Random(seed)
    parts = ["the", " ", "  ", "\n", "'re", "'", "!", "é", "ß", "<|endoftext|>", "<|", "ation", "X", "7", "中", "\t", "½", "_"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(n)]


def test_ids_equal_the_library(definition, library):
    coder = BytePairCoder(definition)
    for text in [*TEXTS, *random_texts(2000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_every_character_splits_as_in_the_library(library):
    for code in range(sys.maxunicode + 1):
        if not 0xD800 <= code < 0xE000:
            text = f"a{chr(code) * 2}b {chr(code)}1"
            if code < 0x3000 or code % 17 == 0:
                found = library.pre_tokenizer.pre_tokenize_str(text)
                assert split_pieces(text) == [text[a:b] for _, (a, b) in found], hex(code)


def test_prefix_counts_equal_encoding_each_prefix(definition, library):
    counter = PrefixCounter(definition)
    for text in [*(t[:400] for t in TEXTS), *random_texts(400)]:
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.counts(text).tolist() == expected, text


def test_digests_and_odd_rows(spark, definition, library):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None])] + [(3, "a"), (None, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoding_digests(df, definition).collect()}
    expected = set()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.add((i, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == expected
    assert encoding_digests(df.limit(0), definition).count() == 0


def test_encode_then_decode_keeps_other_columns(spark, definition):
    df = spark.createDataFrame([("old", "two words", 5), ("x", None, 6)], "ids string, text string, n_tokens int")
    back = decode_ids(encode_texts(df, definition), definition).orderBy("n_tokens").collect()
    assert [(r.text, r.decoded, r.n_tokens) for r in back] == [(None, "", 0), ("two words", "two words", 2)]


def test_budget(spark, definition, library):
    df = spark.createDataFrame([(1, "one two three four"), (2, None), (3, "é é")], "doc_id long, text string")
    rows = {r.doc_id: r for r in token_budget(df, definition, budget=2).collect()}
    assert (rows[1].n_bytes, rows[1].n_tokens, rows[1].over_limit, rows[1].budget_chars) == (18, 4, True, 7)
    assert (rows[2].n_bytes, rows[2].n_tokens, rows[2].over_limit, rows[2].budget_chars) == (0, 0, False, 0)
    assert rows[3].n_bytes == 5
    assert prefix_counts(df, definition).where("doc_id = 2").head().prefix_tokens == [0]
    assert "TOKENIZER_DIR" in os.environ


def test_remembered_values_are_bounded_and_those_in_use_stay():
    computed = []
    squares = Remembered(lambda n: computed.append(n) or n * n, limit=10)
    for n in range(1, 1000):
        assert squares[n] == n * n
        assert squares[0] == 0
        assert len(squares) + len(squares.older) <= 20
    assert computed.count(0) == 1


def test_long_words_are_not_searched_from_every_start():
    class Counting(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    counter = PrefixCounter(tokenizer_definition())
    counter.begun = Counting(counter.begun)
    word = "qz" * 200  # made up: no token holds more than a few of its letters
    assert counter.piece_counts(word)[-1] == len(counter.coder.encode(word))
    assert counter.begun.asked < 5 * len(word)


def test_beginnings_of_words_are_searched_once():
    class Counting(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    counter = PrefixCounter(tokenizer_definition())
    counter.piece_counts(" walked")
    counter.begun = Counting(counter.begun)
    assert counter.piece_counts(" walking") == [len(counter.coder.encode(" walking"[:k])) for k in range(1, 9)]
    assert counter.begun.asked < len(" walking")
