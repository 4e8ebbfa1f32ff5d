"""Exact token counts of every prefix of a text.

For each piece of a text, dynamic programming finds the last token of every
prefix: the one token that may follow the last token of the shorter prefix. The
counts at all prefixes then answer how long a text is in tokens, and where to cut
it for any budget, without encoding it again.
"""

from __future__ import annotations

import re
import struct
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import map_texts
from retailflow.llm.bpe import WIDTH, BytePairCoder, Remembered, split_pieces, words_apart

#: White space before a word: its last character belongs to the word, unless the text ends there.
RUNS = re.compile(r"\s{2,}(?=\S)")
#: Contractions that split in two when their last letter is cut off.
SHORTENED = {"'re", "'ve", "'ll"}
#: Bytes of a remembered beginning of words, and how many of them are remembered.
BEGINNING = 5
BEGINNINGS = 60_000


class PrefixCounter:
    def __init__(self, definition: str):
        self.coder = BytePairCoder(definition)
        #: Ids of tokens, and -1 for what only begins a token.
        self.begun = {s[:k]: -1 for s in self.coder.ids for k in range(1, len(s))} | self.coder.ids
        #: Of each merged token: the rank of its merge, and the two tokens it was made from.
        self.made = {self.coder.merged[rank]: (rank, *divmod(pair, 1 << WIDTH)) for pair, rank in self.coder.ranks.items()}
        self.pairs = Remembered(lambda pair: self.may_follow(*divmod(pair, 1 << WIDTH)))
        self.following = Remembered(self.word_steps)
        self.endings = Remembered(self.tokens_at_end)
        self.beginnings = Remembered(self.last_tokens, BEGINNINGS)

    def may_follow(self, a: int, b: int) -> bool:
        """Whether encoding the two tokens' joined text gives these two tokens again.

        Undo their merges from the latest to the earliest. The boundary would not
        have lasted if the symbols beside it had a merge that came first.
        """
        ranks, made, first = self.coder.ranks, self.made, (-1, -1, -1)
        until = len(ranks)
        while True:
            joined = ranks.get(a << WIDTH | b)
            if joined is not None and joined < until:
                return False
            (rank_a, _, right), (rank_b, left, _) = made.get(a, first), made.get(b, first)
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_a > rank_b:
                until, a = rank_a, right
            else:  # of equal merges the left one comes first
                until, b = rank_b + 1, left

    def tokens_at_end(self, raw: bytes) -> tuple[tuple[int, int], ...]:
        """Each token that these bytes end with, and its length; the longest first."""
        ids = self.coder.ids
        return tuple((ids[raw[k:]], len(raw) - k) for k in range(len(raw)) if raw[k:] in ids)

    def last_tokens(self, raw: bytes) -> tuple[list[int], list[int], int]:
        """Of each prefix of one piece: its last token and its token count; and the first start from which a token may go on.

        Many words begin alike: what is known of a beginning is not searched again.
        """
        known, find, endings = self.pairs, self.begun.get, self.endings
        if len(raw) > BEGINNING:
            last, count, first = self.beginnings[raw[:BEGINNING]]
            last, count = last[:], count[:]
        else:
            last, count, first = [-1], [0], 0
        for end in range(len(last), len(raw) + 1):
            while find(reach := raw[first:end]) is None:  # no token from here reaches this or a later end
                first += 1
            for token, length in endings[reach]:
                start = end - length
                if not start or known[last[start] << WIDTH | token]:
                    break
            last.append(token)
            count.append(count[start] + 1)
        return last, count, first

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of each prefix of one piece, by characters."""
        raw = piece.encode()
        count = self.last_tokens(raw)[1]
        if len(raw) == len(piece):
            counts = count[1:]
        else:
            counts = [count[i] for i in range(1, len(raw) + 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]
        if piece in SHORTENED:
            counts[1] = 2
        return counts

    def steps(self, text: str) -> bytes:
        """What each character adds to the count, as 32-bit integers."""
        pieces, found = split_pieces(text), []
        for piece in pieces:
            if len(pieces) > 1 and piece[0] == " ":
                found.append(self.following[piece[1:]])
            else:
                counts = self.piece_counts(piece)
                found.append(struct.pack(f"<{len(counts)}i", *map(sub, counts, [0, *counts])))
        return b"".join(found)

    def word_steps(self, word: str) -> bytes:
        """The same for a word and the space before it; one of plain letters is a single piece."""
        if not (word.isascii() and word.isalpha()):
            return self.steps(" " + word)
        count = self.last_tokens(b" " + word.encode())[1]
        return array("i", map(sub, count[1:], count)).tobytes()

    def counts(self, text: str) -> np.ndarray:
        """Token counts of text[:0], text[:1], ... up to the whole text."""
        found = [np.zeros(1, np.int64)]
        total, tail = 0, ""
        for part, token in self.coder.parts(text):
            if not part:
                continue
            if token is None:
                words = words_apart(part)
                added = [self.steps(part)] if words is None else [self.steps(words[0]), *map(self.following.__getitem__, words[1:])]
                here = total + np.cumsum(np.frombuffer(b"".join(added), np.int32), dtype=np.int64)
                for run in RUNS.finditer(part):
                    a, b = run.span()
                    here[b - 1] = (here[a - 1] if a else total) + len(self.coder.merge(run[0].encode()))
                tail = part
            else:  # a mark cut short is ordinary text, which may join the piece before it
                tail = split_pieces(tail)[-1] if tail else ""
                base = total - len(self.coder.encode(tail))
                here = np.array([base + len(self.coder.encode(tail + part[:k])) for k in range(1, len(part))] + [total + 1])
                tail = ""
            found.append(here)
            total = int(here[-1])
        return np.concatenate(found)


@lru_cache(maxsize=2)
def counter(definition: str) -> PrefixCounter:
    """One counter per worker process, kept between tasks."""
    return PrefixCounter(definition)


def prefix_counts(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add `prefix_tokens`: the token count after 0, 1, 2, ... characters of each text.

    A null text counts as empty: its only prefix has no tokens. An existing column
    of that name is replaced.
    """

    def count(texts: list[str | None]) -> list[pa.Array]:
        found = [counter(definition).counts(t or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))]

    return map_texts(df, text, "prefix_tokens array<int>", count)


def count_tokens(df: DataFrame, definition: str, budget: int, text: str = "text") -> DataFrame:
    """Add `n_tokens`, and `budget_chars`: the length of the longest prefix of at most `budget` tokens.

    Both are read off the counts of all prefixes, which stay inside the task.
    """

    def count(texts: list[str | None]) -> list[pa.Array]:
        found = [counter(definition).counts(t or "") for t in texts]
        within = [int(np.flatnonzero(f <= budget)[-1]) for f in found]
        return [pa.array([int(f[-1]) for f in found], pa.int64()), pa.array(within, pa.int64())]

    return map_texts(df, text, "n_tokens long, budget_chars long", count)


def token_budget(documents: DataFrame, definition: str, budget: int = 1024) -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds the budget, and where to cut it."""
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, definition, budget).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "budget_chars"
    )
