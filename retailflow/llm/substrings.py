"""Remove passages that occur before, in another document or the same one.

Every window of 20 words is compared with all others. Consecutive windows that
share a minimiser (their smallest hash of 3 words) travel as one packed string to
the minimiser's bucket; sorting the bucket's windows finds each one that has an
earlier twin. Within a task only the first of equal windows travels, so a passage
in a third of all documents puts no more than one string per task in its bucket.
A short phrase that is as common has other words around it each time, so its windows
differ but share a minimiser. Evenly chosen windows are therefore counted first; those of overfull
buckets travel as hashes, dealt out by these, so that equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.llm.batches import free_name, pieces_of
from retailflow.llm.words import mixed, ranges, words_of

WINDOW, MINIMISER = 20, 3
#: Text bytes for each bucket, and for each piece that a task handles at once.
BUCKET_BYTES, PIECE_BYTES = 4 << 20, 2 << 20
#: Windows that a bucket may hold before they are dealt out by their own hashes.
BUCKET_WINDOWS = 1 << 21
#: One in so many windows of all texts is counted to find overfull buckets: some 500 of such a bucket. Only the
#: way that windows travel depends on it, not what is found; counts of all windows would be tasks times buckets.
COUNTED = 4093
PACKED = "bucket int, docs binary, starts binary, counts binary, sizes binary, packed binary, bytes int"


def earlier_twins(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place; places don't fall."""
    order = np.argsort(hashes[:, 0], kind="stable")
    own = hashes[order]
    new = np.r_[True, (own[1:] != own[:-1]).any(1)] if len(own) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
    found = np.zeros(len(own), bool)
    found[order] = place[order] != place[order[first]]
    return found


def window_hashes(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window, and its first word."""
    one, at = words.sequences(window)
    words.hash = mixed(words.hash + np.uint64(1))
    return np.stack([one, words.sequences(window)[0]], 1), at


def buckets_of(words, at: np.ndarray, buckets: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser of each window that begins at one of these words, and its bucket."""
    small = np.zeros(0, np.uint64)
    if len(words.hash) >= window:  # smallest hash of 3 words in each window
        n = len(words.hash) - MINIMISER + 1
        small = mixed((words.hash[:n] * np.uint64(3) + words.hash[1 : n + 1]) * np.uint64(5) + words.hash[2 : n + 2])
        span, width = window - MINIMISER + 1, 1
        while width < span:
            step = min(width, span - width)
            small = np.minimum(small[:-step], small[step:])
            width += step
    small = small[at]
    return small, (mixed(small) % np.uint64(buckets)).astype(np.int32)


def count_windows(batches: Iterator[pa.RecordBatch], buckets: int, window: int, every: int = 1) -> Iterator[pa.RecordBatch]:
    """How many windows each bucket would get, counting one in `every`."""
    found, skipped = [np.zeros(0, np.int32)], 0
    for batch in batches:
        for part in pieces_of(batch, PIECE_BYTES):
            words = words_of(part.column(1))
            m = max(0, len(words.hash) - window + 1)
            at = np.flatnonzero(words.row[:m] == words.row[window - 1 :][:m])
            found.append(buckets_of(words, at[skipped::every], buckets, window)[1])
            skipped = (skipped - len(at)) % every
    own, total = np.unique(np.concatenate(found), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total * every)], ["bucket", "windows"])


def runs(place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive places with one key."""
    begins = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (key[1:] != key[:-1])]) if len(place) else np.zeros(0, np.int64)
    return begins, np.diff(np.r_[begins, len(place)])


def pack_windows(batches: Iterator[pa.RecordBatch], buckets: int, window: int, overfull: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Send each window to its bucket; windows with an earlier twin in the same piece go as such, without words.

    Windows of overfull buckets go as hashes to the bucket that these give.
    """
    names = [c.split()[0] for c in PACKED.split(", ")]
    for batch in batches:
        for part in pieces_of(batch, PIECE_BYTES):
            ids = part.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids, words = ids[order], words_of(part.column(1).take(pa.array(order)))
            own = words.hash
            hashes, at = window_hashes(words, window)
            words.hash = own
            small, bucket = buckets_of(words, at, buckets, window)
            row = words.row[at]
            start = at - words.first[row]
            twin = earlier_twins(hashes, np.unique(ids, return_inverse=True)[1][row] << 32 | start)
            types = [pa.int32(), *[pa.binary()] * 5, pa.int32()]
            dealt = np.isin(bucket, overfull) & ~twin
            if dealt.any():
                sent = np.flatnonzero(dealt)
                to = (hashes[sent, 0] % np.uint64(buckets)).astype(np.int32)
                by = np.argsort(to, kind="stable")
                sent, to = sent[by], to[by]
                cuts = np.flatnonzero(np.diff(to, prepend=-1))
                rows = [(int(to[i]), ids[row[sent[i:j]]].astype(np.int64).tobytes(), start[sent[i:j]].astype(np.int32).tobytes(), None, b"", hashes[sent[i:j]].tobytes(), 0) for i, j in zip(cuts, np.r_[cuts[1:], len(sent)])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            for known in (True, False):
                kept = np.flatnonzero((twin == known) & ~dealt)
                begins, counts = runs(at[kept] + row[kept], np.zeros(len(kept)) if known else small[kept])
                if not len(begins):
                    continue
                begins = kept[begins]
                by = np.argsort(bucket[begins], kind="stable")
                begins, counts = begins[by], counts[by]
                a, b = words.start[at[begins]], words.end[at[begins] + counts + window - 2]
                sizes = (b - a).astype(np.int32)
                cuts = np.flatnonzero(np.diff(bucket[begins], prepend=-1))
                rows = []
                for i, j in zip(cuts, np.r_[cuts[1:], len(begins)]):
                    text = b"" if known else words.data[ranges(a[i:j], sizes[i:j].astype(np.int64))].tobytes()
                    rows.append((int(bucket[begins[i]]), ids[row[begins[i:j]]].astype(np.int64).tobytes(), start[begins[i:j]].astype(np.int32).tobytes(), counts[i:j].astype(np.int32).tobytes(), None if known else sizes[i:j].tobytes(), pa.compress(text, "zstd", asbytes=True), len(text)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repeated_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that have an earlier twin: document, first word, number of windows."""

    def result(doc, start, count) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32())], ["_doc", "_start", "_count"])

    def repeated(docs: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        doc = np.cumsum(np.diff(docs, prepend=docs[:1]) != 0)  # they come in order
        twin = np.flatnonzero(earlier_twins(hashes, doc << 32 | start))
        first, count = runs(start[twin], doc[twin])
        return result(docs[twin[first]], start[twin[first]], count)

    def sorted_bucket(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        for hashed in (True, False):
            own = [r for r in rows if (r["sizes"] == b"") == hashed]
            if own:
                yield (sorted_hashes if hashed else sorted_texts)(own)

    def sorted_hashes(rows: list[dict]) -> pa.RecordBatch:
        docs, starts, hashes = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in (("docs", np.int64), ("starts", np.int32), ("packed", np.uint64)))
        order = np.lexsort((starts, docs))
        return repeated(docs[order], starts[order], hashes.reshape(-1, 2)[order])

    def sorted_texts(rows: list[dict]) -> pa.RecordBatch:
        joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
        docs, starts, sizes = joined("docs", np.int64), joined("starts", np.int32), joined("sizes", np.int32)
        text = np.frombuffer(b"".join(pa.decompress(r["packed"], r["bytes"], "zstd", asbytes=True) for r in rows), np.uint8)
        begins = np.cumsum(sizes, dtype=np.int64) - sizes
        order = np.lexsort((starts, docs))
        found, i = [], 0
        ends = np.cumsum(sizes[order], dtype=np.int64)
        while i < len(order):  # the words' arrays are many times as large as the text
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + PIECE_BYTES // 2)))
            own = order[i:j]
            offsets = np.r_[0, np.cumsum(sizes[own])].astype(np.int64)
            data = text[ranges(begins[own], sizes[own].astype(np.int64))]
            column = pa.LargeStringArray.from_buffers(len(own), pa.py_buffer(offsets), pa.py_buffer(data))
            words = words_of(column)
            hashes, at = window_hashes(words, window)
            run = words.row[at]
            found.append((hashes, own[run], starts[own[run]] + at - words.first[run]))
            i = j
        hashes, run, start = (np.concatenate(x) for x in zip(*found))
        return repeated(docs[run], start, hashes)

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["sizes"] is None:
                yield result(*(np.frombuffer(row[k], t) for k, t in (("docs", np.int64), ("starts", np.int32), ("counts", np.int32))))
                continue
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield from sorted_bucket(rows)
                rows = []
            rows.append(row)
    if rows:
        yield from sorted_bucket(rows)


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add `kept_text`, `n_words` and `n_removed`.

    A word goes if a window of `window` words covers it that also starts earlier:
    in a document with a smaller key, or before in the same one. Windows are judged
    on the given texts, not on what is left. Kept words are joined by one space. A
    null text has no words; rows with a null key are compared with nothing and keep
    all words; repeated rows of one key count as one document.
    """
    given = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_doc"), text)
    size = given.agg(F.sum(F.octet_length(text))).head()[0] or 0
    buckets = max(16, size // BUCKET_BYTES + 1)
    counted = given.mapInArrow(lambda b: count_windows(b, buckets, window, COUNTED), "bucket int, windows long").groupBy("bucket").agg(F.sum("windows").alias("windows"))
    overfull = np.array([r.bucket for r in counted.where(F.col("windows") > BUCKET_WINDOWS).select("bucket").collect()], np.int32)
    packed = given.mapInArrow(lambda b: pack_windows(b, buckets, window, overfull), PACKED)
    found = packed.repartition(min(buckets, 100_000), "bucket").sortWithinPartitions("bucket").mapInArrow(lambda b: repeated_windows(b, window), "_doc long, _start int, _count int")
    source = df.drop("kept_text", "n_words", "n_removed")
    starts, counts = free_name(source, "starts"), free_name(source, "counts")
    runs_of = F.collect_list(F.struct("_start", "_count"))
    by_doc = found.groupBy("_doc").agg(runs_of.alias("_runs")).select("_doc", F.col("_runs._start").alias(starts), F.col("_runs._count").alias(counts))
    joined = source.join(by_doc, source[key].cast("long") == by_doc["_doc"], "left").select(*[source[c] for c in source.columns], by_doc[starts], by_doc[counts])
    schema = StructType([*source.schema.fields, *StructType.fromDDL("kept_text string, n_words long, n_removed long").fields])
    place = source.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, PIECE_BYTES // 2):
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *kept_words(part.column(place), part.column(part.num_columns - 2), part.column(part.num_columns - 1), window)], names=schema.names)

    return joined.mapInArrow(cut, schema)


def kept_words(texts: pa.Array, starts: pa.ListArray, counts: pa.ListArray, window: int) -> list[pa.Array]:
    """What is left of each text without its repeated windows, its words, and those that went."""
    words = words_of(texts)
    sizes = np.array(starts.value_lengths().fill_null(0))
    begin = words.first[np.repeat(np.arange(len(texts)), sizes)] + np.array(starts.flatten())
    ends = begin + np.array(counts.flatten()) + window - 1
    n = len(words.hash)
    covered = np.cumsum(np.bincount(begin, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]) > 0
    kept = np.flatnonzero(~covered)
    length = words.end[kept] - words.start[kept] + 1
    last = np.diff(words.row[kept], append=-1) != 0
    total = np.cumsum(length - last)
    letters = np.append(words.data, np.uint8(32))[ranges(words.start[kept], length - last)]
    letters[total[~last] - 1] = 32
    rows = np.bincount(words.row[kept], length - last, minlength=len(texts)).astype(np.int64)
    offsets = np.r_[0, np.cumsum(rows)].astype(np.int32)
    text = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(letters))
    size = np.diff(words.first)
    return [text, pa.array(size), pa.array(size - np.bincount(words.row[kept], minlength=len(texts)))]
