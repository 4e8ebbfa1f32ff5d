"""Score texts with a log-bilinear language model.

Words fall into classes: frequent words each have their own, all others share one
by their last letters. The model predicts a word's class from the classes of the
two words before it, and the word within its class from its count. The vector that
predicts a class is linear in the vectors of the words before, and its product with
each class's vector gives the scores. Tasks train it on all training texts by
noise-contrastive estimation; their parameters are averaged. Batched matrix products
then give the normaliser of every pair of classes, so probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import pieces_of
from retailflow.llm.components import checkpointed
from retailflow.llm.words import Words, lower_ascii, mixed, words_of

#: Classes of frequent words, of other words by their last two bytes, and one for the end of a text.
OWN, SHARED = 255, 256
CLASSES, END = OWN + SHARED + 1, OWN + SHARED
WIDTH, NOISE, BATCH = 16, 64, 4096
#: A word is frequent if it makes up more than this share of all tokens; so there are at most 100,000 of them.
FREQUENT = 1e-5
PIECE_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20


def tokens_of(column: pa.Array) -> Words:
    return words_of(lower_ascii(column))


def ending_class(words: Words) -> np.ndarray:
    """The shared class of each word, by its last two bytes."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    return (OWN + (mixed(last * np.uint64(256) + before) % np.uint64(SHARED)).astype(np.int64)).astype(np.int16)


@dataclass
class Vocabulary:
    """Frequent words with their counts; totals of the corpus and of each class."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    tokens: int
    kinds: int
    class_tokens: np.ndarray
    class_kinds: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word among the frequent ones, or -1; and its class."""
        at = np.minimum(np.searchsorted(self.hashes, words.hash), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == words.hash if len(self.hashes) else np.zeros(len(at), bool)
        at = np.where(known, at, -1)
        own = np.append(self.own, np.int16(-1))[at]
        return at, np.where(own >= 0, own, ending_class(words))


def with_ends(words: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all tokens, each row followed by its end, and their rows."""
    return np.insert(values, words.first[1:], END), np.insert(words.row, words.first[1:], np.arange(len(words.first) - 1))


def contexts(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the two tokens before each; the end stands for what lies before a text."""
    one, two = np.r_[END, classes[:-1]], np.r_[END, END, classes[:-2]][: len(classes)]
    new = np.flatnonzero(np.diff(rows, prepend=-1))
    one[new] = END
    two[new] = END
    two[np.minimum(new + 1, len(rows) - 1)] = END
    return one, two


def count_words(df: DataFrame, buckets: int) -> DataFrame:
    """Packed counts of all words: rows of `bucket, hashes, counts, classes`, a word in one row only."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, PIECE_BYTES):
                words = tokens_of(part.column(0))
                hashes, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
                kinds = ending_class(words)[first]
                yield from packed(hashes, counts, kinds)

    def packed(hashes, counts, kinds):
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        rows = [(int(bucket[own[0]]), hashes[own].tobytes(), counts[own].astype(np.int64).tobytes(), kinds[own].tobytes()) for own in np.split(order, cuts[1:]) if len(own)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "hashes", "counts", "classes"])

    def summed(pdf: pd.DataFrame) -> pd.DataFrame:
        hashes, first, place = np.unique(np.frombuffer(b"".join(pdf.hashes), np.uint64), return_index=True, return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(pdf["counts"]), np.int64)).astype(np.int64)
        kinds = np.frombuffer(b"".join(pdf.classes), np.int16)[first]
        return pd.DataFrame({"bucket": pdf.bucket[:1], "hashes": [hashes.tobytes()], "counts": [counts.tobytes()], "classes": [kinds.tobytes()]})

    schema = "bucket int, hashes binary, counts binary, classes binary"
    return df.mapInArrow(within, schema).groupBy("bucket").applyInPandas(summed, schema)


def vocabulary_of(counted: DataFrame, texts: int) -> Vocabulary:
    """Totals, and the frequent words; texts: how many ends there are."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts, kinds in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts, kinds = np.frombuffer(counts, np.int64), np.frombuffer(kinds, np.int16)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(np.bincount(kinds, counts, CLASSES).astype(np.int64)), pa.array(np.bincount(kinds, minlength=CLASSES))], ["class", "tokens", "kinds"])

    by_class = {r["class"]: r for r in counted.select("counts", "classes").mapInArrow(totals, "class long, tokens long, kinds long").groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).collect()}
    class_tokens = np.array([by_class[k].tokens if k in by_class else 0 for k in range(CLASSES)])
    class_kinds = np.array([by_class[k].kinds if k in by_class else 0 for k in range(CLASSES)])
    class_tokens[END], class_kinds[END] = texts, int(texts > 0)
    least = class_tokens.sum() * FREQUENT

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], np.int64)
                own = np.flatnonzero(counts > least)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["hashes"], np.int64)[own]), pa.array(counts[own]), pa.array(np.frombuffer(row["classes"], np.int16)[own])], ["hash", "count", "class"])

    rows = counted.mapInArrow(frequent, "hash long, count long, class short").toPandas()
    rows = rows.assign(hash=rows["hash"].to_numpy().view(np.uint64)).sort_values("hash")
    counts, shared = rows["count"].to_numpy(), rows["class"].to_numpy()
    own = np.full(len(rows), -1, np.int16)
    top = np.lexsort((rows["hash"], -counts))[:OWN]
    own[top] = np.arange(len(top))
    np.subtract.at(class_tokens, shared[top], counts[top])
    np.subtract.at(class_kinds, shared[top], 1)
    class_tokens[: len(top)], class_kinds[: len(top)] = counts[top], 1
    return Vocabulary(rows["hash"].to_numpy(), counts, own, int(class_tokens.sum()), int(class_kinds.sum()), class_tokens, class_kinds)


@dataclass
class LogBilinear:
    """before: for each of the two places before a word, the vector that each class adds to the prediction."""

    before: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray) -> LogBilinear:
        rng = np.random.default_rng(0)
        return cls(rng.normal(0, 0.1, (2, CLASSES, WIDTH)), rng.normal(0, 0.1, (CLASSES, WIDTH)), np.log(frequency))

    def learn(self, one: np.ndarray, two: np.ndarray, right: np.ndarray, frequency: np.ndarray, rng: np.random.Generator, rate: float = 0.3) -> None:
        """One step of noise-contrastive estimation: tell each true class from noise that the step's tokens share."""
        noise = rng.choice(CLASSES, NOISE, p=frequency)
        made = self.before[0, one] + self.before[1, two]
        log_noise = np.log(NOISE * frequency)
        chance = lambda score, k: 1 / (1 + np.exp(np.clip(log_noise[k] - score, -30, 30)))
        true = chance((made * self.targets[right]).sum(1) + self.bias[right], right) - 1
        false = chance(made @ self.targets[noise].T + self.bias[noise], noise)
        back = true[:, None] * self.targets[right] + false @ self.targets[noise]
        n = rate / len(right)
        step = lambda rows, values: np.stack([np.bincount(rows, v, CLASSES) for v in values.T], 1)
        to_targets = step(right, true[:, None] * made)
        np.add.at(to_targets, noise, false.T @ made)
        to_bias = np.bincount(right, true, CLASSES) + np.bincount(noise, false.sum(0), CLASSES)
        scale = n / np.sqrt(frequency + 1e-4)[:, None]  # rare classes take larger steps
        self.before[0] -= scale * step(one, back)
        self.before[1] -= scale * step(two, back)
        self.targets -= scale * to_targets
        self.bias -= n * to_bias

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores that each place before gives each class, and the normaliser of each pair of classes before."""
        one, two = self.before[0] @ self.targets.T + self.bias, self.before[1] @ self.targets.T
        normaliser = np.empty((CLASSES, CLASSES))
        weights = np.exp(two - two.max(1, keepdims=True))
        for k in range(CLASSES):
            top = one[k].max()
            normaliser[k] = np.log(weights @ np.exp(one[k] - top)) + top
        return one.astype(np.float32), two.astype(np.float32), (normaliser + two.max(1)).astype(np.float32)


def fit(training: DataFrame, words: Vocabulary) -> LogBilinear:
    """Train on every text; each task starts alike, and tasks count by their tokens."""
    frequency = (words.class_tokens + 1) / (words.class_tokens + 1).sum()
    shared = training.sparkSession.sparkContext.broadcast(words)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear.start(frequency), np.random.default_rng(0), 0
        for batch in batches:
            for part in pieces_of(batch, PIECE_BYTES):
                tokens = tokens_of(part.column(0))
                classes, rows = with_ends(tokens, shared.value.find(tokens)[1])
                one, two = contexts(classes, rows)
                order = rng.permutation(len(classes))
                for i in range(0, len(order), BATCH):
                    own = order[i : i + BATCH]
                    model.learn(one[own], two[own], classes[own], frequency, rng)
                seen += len(order)
        if seen:
            values = np.concatenate([model.before.ravel(), model.targets.ravel(), model.bias])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), float(seen)))], ["place", "value", "weight"])

    rows = training.mapInArrow(learn, "place long, value double, weight double").groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
    model = LogBilinear.start(frequency)
    if len(rows):
        values = rows.sort_values("place")["value"].to_numpy()
        a, b = model.before.size, model.before.size + model.targets.size
        model = LogBilinear(values[:a].reshape(model.before.shape), values[a:b].reshape(model.targets.shape), values[b:])
    return model


def score_texts(df: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: `held_out, n_tokens, n_known, train_tokens, base_score, score`, after learning from rows not held out.

    A token is a word, A to Z in lower case, or a text's end. base_score: log10
    probability of the text by its words' counts alone, one added to each; score: by
    the model. A null text is empty and has only its end. Rows with a null key are
    left out; rows of an equal key are added up as one document.
    """
    context = df.sparkSession.sparkContext
    given = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = given.where("not held_out").select("text")
    size, texts = training.agg(F.sum(F.octet_length("text")), F.count("*")).head()
    buckets = max(16, (size or 0) // BUCKET_BYTES + 1)
    counted = checkpointed(count_words(training, buckets))
    words = vocabulary_of(counted, texts)
    model = fit(training, words)
    log_share = np.log10(words.class_tokens + words.class_kinds + 1.0)
    shared = context.broadcast((words, model.tables(), log_share))
    base = float(np.log10(words.tokens + words.kinds + 1.0))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores without the counts of infrequent words; these words go to their buckets with their documents."""
        words, (first, second, normaliser), log_share = shared.value
        log_counts = np.log10(words.counts + 1.0)
        for batch in batches:
            for part in pieces_of(batch, PIECE_BYTES):
                ids, tokens = part.column(0).to_numpy(zero_copy_only=False), tokens_of(part.column(1))
                at, classes = words.find(tokens)
                n, rare = len(ids), at < 0
                counts = np.bincount(tokens.row[~rare], log_counts[at[~rare]], n) + np.log10(words.class_tokens[END] + 1.0)
                known = np.bincount(tokens.row[~rare], minlength=n) + int(words.class_tokens[END] > 0)
                classes, rows = with_ends(tokens, classes)
                one, two = contexts(classes, rows)
                logs = (first[one, classes] + second[two, classes] - normaliser[one, two]) / np.log(10) - log_share[classes]
                total = np.diff(tokens.first) + 1
                summary = np.stack([total, known, counts, np.bincount(rows, logs, n)], 1)
                bucket = (tokens.hash[rare] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                hashes, docs = tokens.hash[rare][order], ids[tokens.row[rare]][order].astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [(int(bucket[order[i]]), hashes[i:j].tobytes(), docs[i:j].tobytes(), None) for i, j in zip(cuts, np.r_[cuts[1:], len(order)])]
                rows.append((int(ids[0] % buckets), b"", ids.astype(np.int64).tobytes(), summary.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "hashes", "docs", "summary"])

    def looked_up(found: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        """Partial sums per document: tokens, known tokens, logs of counts, logs of the model."""
        parts = []
        local = found[found.summary.notna()]
        if len(local):
            parts.append((np.frombuffer(b"".join(local.docs), np.int64), np.frombuffer(b"".join(local.summary), np.float64).reshape(-1, 4)))
        sent = found[found.summary.isna()]
        if len(sent):
            docs, hashes = np.frombuffer(b"".join(sent.docs), np.int64), np.frombuffer(b"".join(sent.hashes), np.uint64)
            known, counts = (np.frombuffer(b"".join(counted[c]), t) for c, t in (("hashes", np.uint64), ("counts", np.int64)))
            count = np.zeros(len(hashes))
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                count = np.where(known[at] == hashes, counts[at], 0)
            ids, place = np.unique(docs, return_inverse=True)
            sums = np.stack([np.zeros(len(ids)), np.bincount(place, count > 0), np.bincount(place, np.log10(count + 1.0)), np.zeros(len(ids))], 1)
            parts.append((ids, sums))
        ids, sums = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros((0, 4)))
        return pd.DataFrame({"doc": ids, "n_tokens": sums[:, 0], "n_known": sums[:, 1], "counts": sums[:, 2], "model": sums[:, 3]})

    sent = given.select("doc", "text").mapInArrow(local, "bucket int, hashes binary, docs binary, summary binary")
    parts = sent.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInPandas(looked_up, "doc long, n_tokens double, n_known double, counts double, model double")
    sums = parts.groupBy("doc").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "counts", "model")])
    return sums.join(given.groupBy("doc").agg(F.max("held_out").alias("held_out")), "doc").select(
        F.col("doc").alias(key),
        "held_out",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("counts") + F.col("model")).alias("score"),
    )
