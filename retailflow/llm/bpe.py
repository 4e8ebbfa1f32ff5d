"""Byte-pair encoding and decoding of whole texts.

Each piece of a text is encoded with a priority queue of merge ranks over a
doubly linked list of symbols; queue entries whose symbols have changed since
they were queued are skipped. Decoding concatenates the vocabulary's byte
strings. The vocabulary is read from a tokenizer file in the public
`tokenizers` JSON format (byte-level BPE) and travels to the executors with the
task, as it has a fixed size.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from retailflow.llm.batches import map_texts

#: How a text falls into pieces before merging: contractions, words, numbers, signs, white space.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters beyond those whose classes PIECES knows; texts with them are split by the library.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0377\u0400-\u052f\u2010-\u2027\u20a0-\u20bf\u3040-\u3096\u30a1-\u30fa\u4e00-\u9fff\uac00-\ud7a3]")

#: A space amid white space: the run around it falls into pieces as a whole.
BLANK_RUN = re.compile(r"\s (?:\s|\Z)")

#: Bits of a token id where two are packed in one integer.
WIDTH = 20

#: Recent words that a worker remembers, and as many from before; bounds its memory.
MEMORY = 150_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary strings."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_pieces(text: str) -> list[str]:
    """The pieces of a text; their concatenation is the text."""
    if UNUSUAL.search(text) is None:
        return PIECES.findall(text)
    found = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str(text)
    return [text[a:b] for _, (a, b) in found]


def words_apart(text: str) -> list[str] | None:
    """The text cut at its spaces, if each part with the space before it splits on its own; else None."""
    return None if BLANK_RUN.search(text) else text.split(" ")


class Remembered(dict):
    """A dict that computes missing values. When it is full, only what is used again stays."""

    def __init__(self, compute, limit: int = MEMORY):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if isinstance(key, int) or len(key) <= 200:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class BytePairCoder:
    """Encodes and decodes texts by one vocabulary.

    Strings of added tokens (such as an end-of-text mark) inside a text become
    their own ids, as the `tokenizers` library does by default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        of = byte_symbols()
        raw = {k: bytes(of[c] for c in k) for k in spec["model"]["vocab"]}
        self.ids = {raw[k]: i for k, i in spec["model"]["vocab"].items()}
        self.strings = {i: b for b, i in self.ids.items()}
        #: Rank of the merge of two tokens, by both ids in one integer; and the id that each merge makes.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(self.ids[raw[a]] << WIDTH | self.ids[raw[b]], rank)
            self.merged.append(self.ids[raw[a] + raw[b]])
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.following = Remembered(lambda word: self.pack(" " + word))
        longest = max(self.strings) + 1
        self.lengths = np.array([len(self.strings.get(i, b"")) for i in range(longest)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.strings.get(i, b"") for i in range(longest)), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        symbols, ranks, merged = [self.bytes[b] for b in piece], self.ranks, self.merged
        n = len(symbols)
        queue = [r << 32 | i for i in range(n - 1) if (r := ranks.get(symbols[i] << WIDTH | symbols[i + 1])) is not None]
        if not queue:
            return symbols
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heapq.heapify(queue)
        while queue:
            first = heapq.heappop(queue)
            rank, i = first >> 32, first & 0xFFFFFFFF
            if symbols[i] < 0 or (j := after[i]) >= n or ranks.get(symbols[i] << WIDTH | symbols[j]) != rank:
                continue  # stale: one of the two symbols has been merged meanwhile
            symbols[i] = whole = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(whole << WIDTH | symbols[k])) is not None:
                    heapq.heappush(queue, r << 32 | i)
            if (h := before[i]) >= 0 and (r := ranks.get(symbols[h] << WIDTH | whole)) is not None:
                heapq.heappush(queue, r << 32 | h)
        return [s for s in symbols if s >= 0]

    def pack(self, text: str) -> bytes:
        """Ids of a text; of several pieces, those that begin with a space are remembered as words."""
        pieces, packed = split_pieces(text), []
        for piece in pieces:
            if len(pieces) > 1 and piece[0] == " ":
                packed.append(self.following[piece[1:]])
            else:
                ids = self.merge(piece.encode())
                packed.append(struct.pack(f"<{len(ids)}I", *ids))
        return b"".join(packed)

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Runs of ordinary text, and added tokens with their ids."""
        if self.split is None or not any(s in text for s in self.added):
            yield text, None
            return
        for part in self.split.split(text):
            if part:
                yield part, self.added.get(part)

    def encode_packed(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        packed = []
        for part, token in self.parts(text):
            if token is not None:
                packed.append(struct.pack("<I", token))
            elif (words := words_apart(part)) is None:
                packed.append(self.pack(part))
            else:
                packed.append(self.pack(words[0]))
                packed.extend(map(self.following.__getitem__, words[1:]))
        return b"".join(packed)

    def encode(self, text: str) -> list[int]:
        packed = self.encode_packed(text)
        return list(struct.unpack(f"<{len(packed) // 4}I", packed))

    def decode(self, ids) -> str:
        """The vocabulary's strings, one after the other; bytes that aren't valid UTF-8 become replacement characters."""
        ids = np.asarray(ids, np.int64)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self.letters[at].tobytes().decode("utf-8", "replace")


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def coder(definition: str) -> BytePairCoder:
    """One coder per worker process, kept between tasks."""
    return BytePairCoder(definition)


def encode_texts(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add `ids` (token ids) and `n_tokens` (long) to each row.

    A null text counts as empty and has no ids. Repeated rows each keep their own
    result; columns named `ids` or `n_tokens` are replaced. The job is one pass
    without a shuffle: memory is bounded by a batch of texts and a cache of pieces.
    """

    def encode(texts: list[str | None]) -> list[pa.Array]:
        packed = [coder(definition).encode_packed(t or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends), ids), pa.array(np.diff(ends).astype(np.int64))]

    return map_texts(df, text, "ids array<int>, n_tokens long", encode)


def decode_ids(df: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text that each row's token ids stand for; null ids give an empty text."""

    def decode(rows: list) -> list[pa.Array]:
        return [pa.array([coder(definition).decode(r) for r in rows], pa.string())]

    return map_texts(df, ids, "decoded string", decode)


def round_trip(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass: adds `packed_ids`, `n_tokens` and `decoded`.

    `packed_ids` holds the ids as little-endian unsigned 32-bit integers.
    """

    def both(texts: list[str | None]) -> list[pa.Array]:
        own = coder(definition)
        packed = [own.encode_packed(t or "") for t in texts]
        decoded = [own.decode(np.frombuffer(p, "<u4")) for p in packed]
        return [pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(decoded, pa.string())]

    return map_texts(df, text, "packed_ids binary, n_tokens long, decoded string", both)


def encoding_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text decoded from them."""
    return round_trip(documents.select("doc_id", "text"), definition).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
