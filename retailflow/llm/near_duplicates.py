"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams.

Equal texts are one text here. Texts whose MinHash values agree in one of 32
bands are compared: values 16 at a time, dropping a pair as soon as the
posterior probability that it reaches the threshold falls below a tolerance.
What remains is verified on the whole n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import map_texts, pieces_of
from retailflow.llm.components import checkpointed, components
from retailflow.llm.words import mixed, ranges, words_of

WORDS, THRESHOLD = 5, 0.8
VALUES, BANDS = 128, 32  # a pair at the threshold shares no band with probability 5e-8
TOLERANCE = 1e-6
STEP = 16
#: Texts, and bytes of them, of one band value that one comparison holds; larger groups are compared block by block.
BLOCK_ROWS, BLOCK_BYTES = 1024, 4 << 20

FACTORS = (mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
OFFSETS = (mixed(np.arange(1001, VALUES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingles_of(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's n-grams, and their rows. Fewer than n words count as one n-gram, no word as none."""
    words = words_of(column)
    hashes, at = words.sequences(n)
    rows = words.row[at]
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        whole = np.array([mixed(np.array([hash(tuple(words.hash[words.first[r] : words.first[r + 1]].tolist())) & (2**64 - 1)], np.uint64))[0] for r in short], np.uint64)
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        hashes, rows = hashes[order], rows[order]
    return hashes, rows


def sketches(column: pa.Array, n: int = WORDS) -> list[bytes | None]:
    """128 MinHash values of each row as 32-bit integers; null for a text without words."""
    hashes, rows = shingles_of(column, n)
    found: list[bytes | None] = [None] * len(column)
    if not len(rows):
        return found
    begins = np.flatnonzero(np.diff(rows, prepend=-1))
    low = np.empty((len(begins), VALUES), np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(VALUES):
        low[:, k] = np.minimum.reduceat(short * FACTORS[k] + OFFSETS[k], begins)
    for r, values in zip(rows[begins].tolist(), low):
        found[r] = values.tobytes()
    return found


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed among the first 16, 32, ... values for a pair to stay.

    With a uniform prior on the similarity, the posterior after m of n matches is
    a beta distribution, whose upper tail is a binomial sum.
    """
    tail = lambda n, m: sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return [next(m for m in range(n + 1) if tail(n, m) >= tolerance) for n in range(STEP, VALUES + 1, STEP)]


def compared(group: np.ndarray, block: np.ndarray, across: np.ndarray, band: np.ndarray, values: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that may reach the threshold.

    Groups lie one after the other. A group of two blocks (across) gives only
    pairs between them. Each pair is left to the first band that it shares.
    """
    left, right = [], []
    keys = values.reshape(len(values), BANDS, -1)
    for d in range(1, len(group)):
        i = np.flatnonzero(group[:-d] == group[d:])
        if not len(i):
            break
        i = i[~across[i] | (block[i] != block[i + d])]
        for n, m in zip(range(0, VALUES, STEP), least):
            agree = (values[i, n : n + STEP] == values[i + d, n : n + STEP]).sum(1)
            agree = agree if not n else agree + before
            stay = agree >= m
            i, before = i[stay], agree[stay]
        if len(i):
            first = (keys[i] == keys[i + d]).all(2).argmax(1)
            i = i[first == band[i]]
            left.append(i)
            right.append(i + d)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def verified(texts: pa.Array, left: np.ndarray, right: np.ndarray, threshold: float, n: int) -> np.ndarray:
    """Whether each pair of texts reaches the threshold, by their whole n-gram sets."""
    used, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = place[: len(left)], place[len(left) :]
    hashes, rows = shingles_of(texts.take(pa.array(used)), n)
    _, ids = np.unique(hashes, return_inverse=True)
    order = np.unique(rows.astype(np.int64) * (len(hashes) + 1) + ids)
    rows, ids = np.divmod(order, len(hashes) + 1)
    first = np.searchsorted(rows, np.arange(len(used) + 1))
    size, found = np.diff(first), np.zeros(len(left), bool)
    marked = np.zeros(len(hashes) + 1, bool)
    by = np.argsort(left, kind="stable")
    cuts = np.flatnonzero(np.diff(left[by], prepend=-1))
    for at in np.split(by, cuts[1:]):
        a, b = left[at[0]], right[at]
        own = ids[first[a] : first[a + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids[ranges(first[b], size[b])]].astype(np.int64), np.cumsum(size[b]) - size[b])
        marked[own] = False
        found[at] = common >= threshold * (size[a] + size[b] - common) - 1e-9
    return found


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row linked to each row, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_groups(batches: Iterator[pa.RecordBatch], threshold: float, n: int) -> Iterator[pa.RecordBatch]:
    """Per group and text with a link: the number of links, and the smallest text linked to it.

    Takes rows sorted by group; the rows of an unfinished group wait for the next batch.
    """
    least, rest = least_matches(threshold), None

    def result(table: pa.Table) -> pa.RecordBatch:
        ids, cells = table["text_id"].to_numpy(), table["key"].to_numpy() + table["low"].to_numpy() * 7919 + table["high"].to_numpy()
        if len(again := np.flatnonzero((ids[1:] == ids[:-1]) & (cells[1:] == cells[:-1]))):  # of repeated rows
            table = table.take(pa.array(np.delete(np.arange(len(ids)), again)))
        col = lambda name: table[name].to_numpy()
        cell = np.stack([col("key"), col("low"), col("high")], 1)
        group = np.cumsum(np.r_[False, (cell[1:] != cell[:-1]).any(1)]) if len(cell) else np.zeros(0, np.int64)
        values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, VALUES)
        left, right = compared(group, col("block"), col("low") != col("high"), col("band"), values, least)
        if len(left):
            true = verified(table["text"].combine_chunks(), left, right, threshold, n)
            left, right = left[true], right[true]
        ids = col("text_id")
        links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
        has = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(links[has]), pa.array(ids[local_roots(len(ids), left, right)[has]])], ["text_id", "links", "root"])

    for batch in batches:
        for part in pieces_of(batch):
            table = pa.Table.from_batches([part])
            table = table if rest is None else pa.concat_tables([rest, table])
            same = np.ones(len(table), bool)
            for name in ("key", "low", "high"):
                values = table[name].to_numpy()
                same &= values == values[-1]
            cut = len(table) - int(same[::-1].argmin() or len(table))
            rest = table.slice(cut)
            if cut:
                yield result(table.slice(0, cut))
    if rest is not None:
        yield result(rest)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, n: int = WORDS) -> DataFrame:
    """Per row: `class_id`, `n_links` and `n_copies`.

    class_id: the smallest key of all texts linked to the row's text, directly or
    through others. n_links: different texts whose n-gram sets have at least the
    given Jaccard similarity to its own. n_copies: rows with an equal text, itself
    included. Texts without words, and null texts, are each alone. Rows with a null
    key take no part and are left out; rows of an equal key are equal rows or
    other texts of the same class.
    """
    given = df.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    hashed = given.select("doc_id", "text", F.md5("text").alias("content"))
    sketched = checkpointed(map_texts(hashed, "text", "sketch binary", lambda column: [pa.array(sketches(column, n), pa.binary())], arrays=True).select("doc_id", "content", "sketch", F.octet_length("text").alias("size")))

    texts = sketched.where("sketch is not null").groupBy("content").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies"), F.first("sketch").alias("sketch"), F.first("size").alias("size"))
    texts = checkpointed(texts)

    width = 4 * VALUES // BANDS
    # A band's number is in the lowest bits of its key.
    band_key = lambda b: F.shiftleft(F.xxhash64(b, F.substring("sketch", b * width + 1, F.lit(width))), 5).bitwiseOR(b.cast("long"))
    keys = texts.select("text_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band_key)).alias("key"))
    met = checkpointed(keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key")).join(texts.select("text_id", "size"), "text_id")
    one, band = F.xxhash64("text_id"), F.col("key").bitwiseAND(F.lit(BANDS - 1)).cast("int")
    groups = met.groupBy("key").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.sum(F.shiftright(one, 24)).alias("sum"), F.bit_xor(one).alias("xor"))
    # The same texts often meet in many bands: the first of these is enough.
    groups = groups.groupBy("rows", "sum", "xor").agg(F.min(F.struct(band.alias("band"), "key", "bytes")).alias("g"))
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("g.bytes") / BLOCK_BYTES)).cast("int")
    groups = groups.select("g.band", "g.key", blocks.alias("blocks"))
    member = met.join(groups, "key").withColumn("block", F.pmod(F.xxhash64("text_id", "key"), F.col("blocks")).cast("int"))
    cells = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("text_id", "band", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    filled = cells.join(texts.select("text_id", "content", "sketch"), "text_id").join(given.withColumnRenamed("doc_id", "text_id"), "text_id").where(F.md5("text") == F.col("content")).drop("content")
    filled = filled.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "text_id")
    found = checkpointed(filled.mapInArrow(lambda batches: link_groups(batches, threshold, n), "text_id long, links long, root long"))

    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    of_text = texts.select("content", "text_id", "n_copies").join(links, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    return sketched.select("doc_id", F.when(F.col("sketch").isNotNull(), F.col("content")).alias("content")).join(of_text, "content", "left").select(
        F.col("doc_id").alias(key),
        F.coalesce("component", "text_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )
