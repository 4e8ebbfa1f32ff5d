"""Find benchmark passages in documents, also with substituted words.

Spaced seeds: each mask hashes some positions of a run of words and ignores the
others, so a run still matches when an ignored word differs. Seeds of documents
join seeds of benchmark items; around each hit, the item is compared word by word.

Tasks pick the seeds that the benchmark may have by Bloom filters, one for items of
each order of length, so that a long item doesn't widen the stretches kept for short
ones. Filters grow with the benchmark up to a fixed size; beyond it, the benchmark is
sought in parts. A phrase that many items share meets them all in each document that
has it, so a pair goes on only if enough of the item's words are near the phrase.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import pieces_of
from retailflow.llm.components import checkpointed, without_keys
from retailflow.llm.words import BASE, SIGNS, Words, mixed, words_of

#: Which words of a run are hashed (1) and which may differ (0). Wherever up to a fifth of the words of an
#: item of at least SHORTEST words differ, one of these masks still fits between them: that holds for all
#: places in up to 20 words, and of a longer item either the first 10 words or the rest has no more than its fifth.
MASKS = ("1111011", "10101111", "11011101", "110010111", "1111000011")
#: Items of fewer words leak only as a whole.
SHORTEST = 8
#: Share of an item's words that must stand in the document, in order, for a leak.
OVERLAP = 0.8
#: Places in a Bloom filter that each seed marks, and bits of the filter for each seed: 3 in 100,000 other seeds pass.
PROBES, BITS_EACH = 6, 32
#: Seeds sought at once, at most about; a filter then takes 8 MB, and there are at most as many as orders of length.
SOUGHT = 1 << 21
#: Bits for the words of an item or stretch, 64 in each of these numbers.
MARKS = 4


def masks_for(lengths: set[int]) -> dict[str, range]:
    """The masks for items of these numbers of words, and the numbers that each is for."""
    return dict.fromkeys(MASKS, range(SHORTEST, 1 << 31)) | {"1" * n: range(n, n + 1) for n in sorted(lengths) if 0 < n < SHORTEST}


def passing(table: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Which seeds the Bloom filter lets pass."""
    own, last = np.arange(len(seed)), np.uint64(len(table) * 8 - 1)
    low, high = seed & np.uint64(0xFFFFFFFF), seed >> np.uint64(32) | np.uint64(1)
    for k in range(PROBES):
        slot = low[own] + np.uint64(k) * high[own] & last
        own = own[table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
    return own


def bloom_filters(sought: DataFrame, bits: int) -> dict[int, np.ndarray]:
    """A Bloom filter of the seeds of each order of length, put together in tasks."""
    low, high = F.col("seed").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("seed", 32).bitwiseOR(F.lit(1))
    slots = F.array(*[(low + high * k).bitwiseAND(F.lit((1 << bits) - 1)) + 1 for k in range(PROBES)])
    marked = sought.select("order", F.explode(slots).alias("slot"))
    parts = marked.groupBy("order", F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    filters: dict[int, np.ndarray] = {}
    for row in parts.collect():
        table = filters.setdefault(row.order, np.zeros(1 << bits - 3, np.uint8))
        at = (row.part - 1) * len(row.marks)
        table[at : at + len(row.marks)] = np.frombuffer(row.marks, np.uint8)
    return filters


def marks_of(hashes: np.ndarray) -> np.ndarray:
    """One of 64 * MARKS bits for each different word."""
    there = np.bincount((mixed(hashes) % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) > 0
    return np.packbits(there, bitorder="little").view(np.int64)


def seeds(words: Words, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the masked words at each position where the mask fits in one row, and these positions."""
    m = len(words.hash) - len(mask) + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(m, number + 1, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * BASE + words.hash[k : m + k]
    at = np.flatnonzero(words.row[:m] == words.row[len(mask) - 1 :])
    return mixed(total[at]), at


def loose_words(column: pa.Array) -> Words:
    """Words without regard to case and ASCII signs."""
    return words_of(pc.utf8_lower(column), SIGNS)


def item_seeds(batches: Iterator[pa.RecordBatch], masks: dict[str, range]) -> Iterator[pa.RecordBatch]:
    """Seeds of the items with their places, the item's number of words and its order of length, and the words' marks."""
    for batch in batches:
        words = loose_words(batch.column(1))
        size = np.diff(words.first)
        order = np.where(size < SHORTEST, 0, np.log2(np.maximum(size, 1)).astype(np.int64))
        marks = pa.array([marks_of(words.hash[a:b]) for a, b in zip(words.first, words.first[1:])], pa.list_(pa.int64()))
        for number, (mask, lengths) in enumerate(masks.items()):
            found, at = seeds(words, mask, number)
            own = (size[words.row[at]] >= lengths.start) & (size[words.row[at]] < lengths.stop)
            found, at = found[own], at[own]
            row = words.row[at]
            columns = [pa.array(found.view(np.int64)), batch.column(0).take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in (at - words.first[row], size[row], order[row])), marks.take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "item", "item_at", "size", "order", "item_marks"])


def document_seeds(batches: Iterator[pa.RecordBatch], filters: dict[int, np.ndarray], around: dict[int, int], masks: dict[str, range]) -> Iterator[pa.RecordBatch]:
    """For each order of length: stretches of words with seeds that its items may have, and as many words as they have on either side."""
    whole = np.bitwise_or.reduce(list(filters.values()))
    for batch in batches:
        for part in pieces_of(batch, 4 << 20):
            words, hits = loose_words(part.column(1)), []
            for number, mask in enumerate(masks):
                found, at = seeds(words, mask, number)
                own = passing(whole, found)
                hits.append((found[own], at[own]))
            found, at = (np.concatenate(x) for x in zip(*hits))
            order = np.argsort(at, kind="stable")
            found, at = found[order], at[order]
            for kind, table in filters.items():
                own = passing(table, found)
                rows = list(stretches(words, found[own].view(np.int64), at[own], around[kind], max(map(len, masks))))
                if rows:
                    owner, *columns = zip(*rows)
                    kinds = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), *map(pa.array, columns, kinds)], ["doc", "begin", "words", "marks", "hits"])


def stretches(words: Words, found: np.ndarray, at: np.ndarray, around: int, longest: int) -> Iterator[tuple]:
    """Row, first word, words, their marks and seeds of each stretch; seeds no farther apart than `around` share one."""
    row = words.row[at]
    new = np.flatnonzero((np.diff(at, prepend=-around - 1) > around) | (np.diff(row, prepend=-1) != 0))
    for i, j in zip(new, np.r_[new[1:], len(at)]):
        base = words.first[row[i]]
        own = words.hash[max(base, at[i] - around) : min(words.first[row[i] + 1], at[j - 1] + around + longest)]
        yield row[i], max(0, at[i] - around - base), own.view(np.int64), marks_of(own), [{"seed": s, "at": p} for s, p in zip(found[i:j].tolist(), (at[i:j] - base).tolist())]


def words_in_order(stretch: np.ndarray, item: np.ndarray, offsets: list[int]) -> int:
    """Most words of the item that stand in the stretch, at any of these offsets, in the item's order."""
    own, places = [], []
    for offset in offsets:
        at = np.arange(len(item)) + offset
        inside = np.flatnonzero((at >= 0) & (at < len(stretch)))
        same = inside[stretch[at[inside]] == item[inside]]
        own.append(same)
        places.append(same + offset)
    if len(offsets) == 1:
        return len(own[0])
    own, places = np.concatenate(own), np.concatenate(places)
    ends: list[int] = []  # the earliest place at which a rising row of each length can end
    for place in places[np.lexsort((-places, own))].tolist():
        i = bisect_left(ends, place)
        ends[i : i + 1] = [place]
    return len(ends)


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the item's words that stand in the stretch in order, at the offsets that its seeds gave."""
    for batch in batches:
        columns = (batch.column(i).to_pylist() for i in (2, 3, 4, 5))
        matched = [words_in_order(np.array(stretch), np.array(item), [o - begin for o in offsets]) for stretch, begin, item, offsets in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(matched, pa.int32()), batch.column(4).value_lengths().cast(pa.int32())], ["doc", "item", "matched", "words"])


def matches(given: DataFrame, sought: DataFrame, item_words: DataFrame, n: int, masks: dict[str, range], overlap: float, kinds: tuple[str, str]) -> DataFrame:
    """How many words of an item stand in a stretch of a document, for all pairs with a common seed that may reach the overlap."""
    filters = bloom_filters(sought, max(15, (n * BITS_EACH).bit_length()))
    if not filters:
        return given.sparkSession.createDataFrame([], f"doc {kinds[0]}, item {kinds[1]}, matched int, words int")
    around = {r.order: r.size for r in sought.groupBy("order").agg(F.max("size").alias("size")).collect()}
    shared = given.sparkSession.sparkContext.broadcast(filters)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return document_seeds(batches, shared.value, around, masks)

    found = given.mapInArrow(search, f"doc {kinds[0]}, begin int, words array<long>, marks array<long>, hits array<struct<seed: long, at: int>>")
    found = checkpointed(found.withColumn("stretch", F.monotonically_increasing_id()))
    hits = found.select("stretch", "marks", F.explode("hits").alias("hit")).select("stretch", "marks", "hit.seed", "hit.at")
    # Each bit that only the item has stands for a word that the stretch lacks.
    lacking = sum(F.bit_count(F.col("item_marks")[i].bitwiseAND(F.bitwise_not(F.col("marks")[i]))) for i in range(MARKS))
    likely = hits.join(sought, "seed").where((F.col("size") - lacking) / F.col("size") >= overlap)
    pairs = likely.groupBy("stretch", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("offsets"))
    both = pairs.join(found.select("stretch", "doc", "begin", "words"), "stretch").join(item_words, "item")
    return both.select("doc", "item", "words", "begin", "item_words", "offsets").mapInArrow(compared, f"doc {kinds[0]}, item {kinds[1]}, matched int, words int")


def leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", overlap: float = OVERLAP) -> DataFrame:
    """One row for each document and benchmark item that it contains: key, item and `overlap`.

    overlap: the share of the item's words found in the document in order, at least
    the given one. Every place with up to a fifth of the words substituted is found.
    Items of fewer than eight words must occur whole, as parts of them occur by
    chance. Case and ASCII signs don't count. Rows without key or text are left out.
    Repeated rows give one row.
    """
    kinds = dict(df.dtypes)[key], dict(benchmark.dtypes)[item]
    items = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).alias("item"), text)
    given = df.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc"), text)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = loose_words(batch.column(1))
            own = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), own], ["item", "item_words"])

    item_words = items.mapInArrow(hashed, f"item {kinds[1]}, item_words array<long>").distinct()
    lengths = item_words.select(F.size("item_words").alias("n")).where(F.col("n") < SHORTEST).distinct().collect()
    masks = masks_for({r.n for r in lengths})
    sought = checkpointed(items.mapInArrow(lambda b: item_seeds(b, masks), f"seed long, item {kinds[1]}, item_at int, size int, order int, item_marks array<long>"))
    n = sought.count()
    parts = n // SOUGHT + 1
    matched = [matches(given, sought.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), item_words, n // parts, masks, overlap, kinds) for part in range(parts)]
    share = F.max(F.col("matched") / F.col("words"))
    return reduce(DataFrame.union, matched).groupBy(F.col("doc").alias(key), F.col("item").alias(item)).agg(share.alias("overlap")).where(F.col("overlap") >= overlap)


def without_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; all columns stay."""
    return without_keys(df, leaks(df, benchmark, key, text), key)
