"""Tell the language of a text from its averaged subword embeddings.

Subwords are runs of 1 to 3 bytes of the lower-cased text, hashed to slots. A
text's vector is the mean of its subwords' embeddings; a linear softmax gives the
languages' probabilities. Both are trained together by stochastic gradient descent
on a bounded sample of labelled texts. A held-back part of the sample calibrates
the probabilities and the score below which a text is rejected.

The softmax is sure of one of its languages even where a text is in none of them.
So a text must also be familiar: its subwords must be as usual in the language told
as calibration finds them, which compares each language's texts with the others as
if their own had not been learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import ARRAY_BYTES, map_texts, pieces_of
from retailflow.llm.words import BASE, raw_bytes

SLOTS, WIDTH, LONGEST = 1 << 15, 12, 3
#: Labelled texts that the classifier learns from, about, and of each language at least; each counts over its whole length.
SAMPLE, LEAST_OF_EACH = 4000, 20
#: A text is rejected below this share of the score that all but a thousandth of rightly told texts reach.
REJECTED = 0.6
#: Subwords of usual familiarity that are added to each text, so that a few rare ones don't reject a short text.
BENEFIT = 10
UNKNOWN = "und"
#: ASCII signs, digits and white space say nothing about a language; each run of them counts as one blank.
QUIET = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def subwords(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: the slots of all subwords, and their rows in order."""
    data, offsets = raw_bytes(pc.utf8_lower(column))
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    quiet = QUIET[data]
    kept = ~quiet | ~np.r_[True, quiet[:-1]]
    data, row = np.where(quiet, 32, data)[kept].astype(np.uint64), row[kept]
    found, total = [], np.zeros(len(data), np.uint64)
    for n in range(1, min(LONGEST, len(data)) + 1):
        m = len(data) - n + 1
        total = total[:m] * np.uint64(257) + data[n - 1 :] + np.uint64(1)
        inside = row[:m] == row[n - 1 :]
        found.append(((total[inside] * BASE >> np.uint64(64 - 15)).astype(np.int32), row[:m][inside]))
    return found


def has_letter(column: pa.Array) -> np.ndarray:
    return np.array(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each slot for each language: embedding times softmax layer
    bias: np.ndarray
    sharpness: float
    least: float
    usual: np.ndarray  # of each slot in each language: logarithm of its share of the subwords
    typical: float  # mean of these over a text in its own language
    familiar: float  # texts below are in none of the languages

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated probability of each language, a row for each text, and how usual the text is in the likeliest."""
        total, n = np.zeros((len(column), len(self.languages))), np.zeros(len(column))
        found = subwords(column)
        for slots, rows in found:
            if len(rows):
                begins = np.flatnonzero(np.diff(rows, prepend=-1))
                n[rows[begins]] += np.diff(begins, append=len(rows))
                for k, weights in enumerate(self.weights.T.astype(np.float32)):
                    total[rows[begins], k] += np.add.reduceat(weights[slots], begins)
        chances = softmax((total / np.maximum(n, 1)[:, None] + self.bias) * self.sharpness)
        told, usual = chances.argmax(1), np.full(len(column), self.typical * BENEFIT)
        for slots, rows in found:
            usual += np.bincount(rows, self.usual[slots, told[rows]], minlength=len(column))
        return chances, usual / (n + BENEFIT)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label of each text, the slots of its subwords and how often each occurs, as bytes."""
    for batch in batches:
        for part in pieces_of(batch, ARRAY_BYTES):
            found = [(np.zeros(0, np.int32), np.zeros(0, np.int32)), *subwords(part.column(0))]
            slots, rows = (np.concatenate(x) for x in zip(*found))
            kinds, counts = np.unique(rows.astype(np.int64) * SLOTS + slots, return_counts=True)
            cuts = np.searchsorted(kinds, np.arange(part.num_rows + 1) * SLOTS)
            slots, counts = (kinds % SLOTS).astype(np.uint16), counts.astype(np.uint32)
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (slots, counts)]
            yield pa.RecordBatch.from_arrays([part.column(1), *packed], ["label", "slots", "counts"])


def train(kinds: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 5, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1)), np.zeros(1), 1.0, 0.0, np.zeros((SLOTS, 1)), 0.0, 0.0)
    rng = np.random.default_rng(seed)
    right = np.searchsorted(languages, labels)
    embeddings = rng.normal(0, 0.1, (SLOTS, WIDTH))
    layer, bias = rng.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    shuffled = rng.permutation(len(kinds))
    held = shuffled[: len(kinds) // 5]
    own = shuffled[len(held) :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for r in rng.permutation(own):
            slot, count = kinds[r]
            if not len(slot):
                continue
            share = count / count.sum()
            mean = share @ embeddings[slot]
            error = softmax((mean @ layer + bias)[None])[0]
            error[right[r]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embeddings[slot] -= step * 20 * share[:, None] * back
    usual = np.full((SLOTS, len(languages)), 0.5, np.float32)
    for r in own:
        usual[kinds[r][0], right[r]] += kinds[r][1]
    usual = np.log(usual / usual.sum(0))
    model = LanguageModel(languages, embeddings @ layer, bias, 1.0, 0.0, usual, 0.0, -np.inf)
    held = held if len(held) else own
    means = np.array([count @ model.weights[slot] / max(1, count.sum()) for slot, count in (kinds[r] for r in held)]) + bias
    losses = {}
    for sharpness in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0):
        losses[sharpness] = -np.log(softmax(means * sharpness)[np.arange(len(held)), right[held]] + 1e-9).mean()
    model.sharpness = min(losses, key=losses.get)
    found = softmax(means * model.sharpness)
    told = (found.argmax(1) == right[held]) & np.array([len(kinds[r][0]) > 0 for r in held])
    if told.any():
        model.least = float(np.quantile(found.max(1)[told], 0.001)) * REJECTED
        model.typical, model.familiar = familiarity([kinds[r] for r in held[told]], right[held[told]], usual)
    return model


def familiarity(kinds: list[tuple[np.ndarray, np.ndarray]], right: np.ndarray, usual: np.ndarray) -> tuple[float, float]:
    """How usual texts are in their own language, and the least that one must be to count as in it.

    That is half-way to how usual they are in the likeliest language but their own, or
    lower, where more than a thousandth of the texts would be rejected.
    """
    means = np.array([count @ usual[slot] / count.sum() for slot, count in kinds])
    own = means[np.arange(len(right)), right]
    means[np.arange(len(right)), right] = -np.log(SLOTS)  # with no other language: as usual as any slot
    typical = float(np.median(own))
    return typical, float(min(np.quantile(own, 0.001), (typical + np.median(means.max(1))) / 2))


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from about SAMPLE labelled texts, chosen by a hash, as many of every language.

    Every language is learned, however many there are: of each come LEAST_OF_EACH texts
    or more, or all that it has.
    """
    given = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"), F.col(key).alias("key"))
    sizes = given.groupBy("label").count()
    each = max(LEAST_OF_EACH, SAMPLE // max(1, sizes.count()))
    place = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = given.join(F.broadcast(sizes), "label").where(place * F.col("count") < each).select("text", "label")
    rows = sorted((bytes(r.slots), bytes(r.counts), r.label) for r in sample.mapInArrow(slot_counts, "label string, slots binary, counts binary").collect())
    return train([(np.frombuffer(slots, np.uint16), np.frombuffer(counts, np.uint32)) for slots, counts, _ in rows], [name for *_, name in rows])


def tell_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`.

    A null text, or one without a letter, is `und` with score 0. rejected: such a
    text, or one whose score or familiarity is below what calibration expects of any
    text in a learned language. The whole text counts.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def tell(column: pa.Array) -> list[pa.Array]:
        own = shared.value
        (found, usual), letters = own.scores(column), has_letter(column)
        names = np.where(letters, np.array(own.languages, object)[found.argmax(1)], UNKNOWN)
        score = np.where(letters, found.max(1), 0.0)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(~letters | (score < own.least) | (usual < own.familiar))]

    return map_texts(df, text, "lang_pred string, score double, rejected boolean", tell, arrays=True)
