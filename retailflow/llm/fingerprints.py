"""Fingerprints of documents that don't depend on the order of paragraphs.

A fingerprint is the sum of wide vectors hashed from the paragraphs, so it can be
updated: add the vector of a new paragraph, subtract that of a deleted one. Four
numbers modulo 2**62 tell whether two documents have the same paragraphs. The
others hold two counters modulo 2**31 each, more than a text can have sentences:
every sentence of a paragraph raises a random half of the counters, so their
correlation shows how much text is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.ordering import range_of

EXACT, HASHES = 4, 3
MODULUS = (1 << 62) - 1
COUNTERS, ONES = 0x7FFFFFFF7FFFFFFF, 0x0001000100010001
#: Sentences counted with four counters to a number, before these are spread over two numbers.
COUNTED, NARROW, SPREAD = 0x7FFF, 0x7FFF7FFF7FFF7FFF, 0x00007FFF00007FFF
#: A sentence's end within a paragraph.
SENTENCE = r"\n|(?<=[.!?]) "
ROWS = 4000


def total(items: Column, size: int, vector, mask: int) -> Column:
    """Sum of the items' vectors, each number taken modulo a power of two."""
    return F.aggregate(items, F.array_repeat(F.lit(0).cast("long"), size), lambda sums, item: F.zip_with(sums, vector(item), lambda a, b: (a + b).bitwiseAND(F.lit(mask))))


def fingerprint(text: Column) -> Column:
    """array<long>: 4 numbers for equality, the number of sentences, and 96 packed pairs of counters. A null text is empty."""
    text = F.coalesce(text, F.lit(""))
    exact = lambda paragraph: F.array(*[F.xxhash64(paragraph, F.lit(k)).bitwiseAND(F.lit(MODULUS)) for k in range(EXACT)])
    shifts = F.array(*[F.lit(s) for s in range(16)])
    bits = lambda number: F.transform(shifts, lambda s: F.call_function("shiftrightunsigned", number, s).bitwiseAND(F.lit(ONES)))
    raised = lambda sentence: F.flatten(F.transform(F.array(*[F.xxhash64(sentence, F.lit(100 + k)) for k in range(HASHES)]), bits))
    spread = lambda packed: F.concat(F.transform(packed, lambda x: x.bitwiseAND(F.lit(SPREAD))), F.transform(packed, lambda x: F.shiftrightunsigned(x, 16).bitwiseAND(F.lit(SPREAD))))
    parts = lambda sentences: F.transform(F.sequence(F.lit(1), F.size(sentences), F.lit(COUNTED)), lambda i: F.slice(sentences, i, F.lit(COUNTED)))
    counted = lambda sentences: total(parts(sentences), 32 * HASHES, lambda part: spread(total(part, 16 * HASHES, raised, NARROW)), COUNTERS)
    sized = F.transform(F.array(F.split(text, SENTENCE)), lambda sentences: F.concat(F.array(F.size(sentences).cast("long")), counted(sentences)))
    return F.concat(total(F.split(text, "\n"), EXACT, exact, MODULUS), F.element_at(sized, 1))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of all paragraphs of both; with sign -1, of the first without those of the second."""
    high = 0x8000000080000000 - (1 << 64)  # kept apart from the counters, so that no difference borrows from the next

    exact = lambda x, y: (x + F.lit(sign) * y).bitwiseAND(F.lit(MODULUS))
    counters = (lambda x, y: (x + y).bitwiseAND(F.lit(COUNTERS))) if sign > 0 else (lambda x, y: (x.bitwiseOR(F.lit(high)) - y).bitwiseAND(F.lit(COUNTERS)))
    part = lambda v, i, n: F.slice(v, i, n)
    n = EXACT + 1
    return F.concat(F.zip_with(part(a, 1, n), part(b, 1, n), exact), F.zip_with(part(a, n + 1, 32 * HASHES), part(b, n + 1, 32 * HASHES), counters))


def as_text(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")


def deviations(vector: Column) -> Column:
    """How far each counter lies from half the sentences, times two."""
    n = F.element_at(vector, EXACT + 1)
    packed = F.slice(vector, EXACT + 2, 32 * HASHES)
    lanes = F.flatten(F.transform(packed, lambda x: F.array(*[F.shiftrightunsigned(x, 32 * k).bitwiseAND(F.lit(0x7FFFFFFF)) for k in range(2)])))
    return F.transform(lanes, lambda c: (2 * c - n).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Correlation of two `deviations`, from 0 to 1: about the share of common sentences; 1 for equal ones."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    norm = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, 1.0).when(norm == 0, 0.0).otherwise(F.least(F.greatest(dot(a, b) / norm, F.lit(0.0)), F.lit(1.0)))


def with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's key, text and fingerprint, and those of the row with the next key; after the last comes the first.

    Rows are dealt out by ranges of keys, and the first of each range also goes to the range before.
    """
    given = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranged = given.withColumn("range", range_of(given, "key", ROWS))
    firsts = ranged.groupBy("range").agg(F.min("key").alias("first"))  # at most 16,384 rows
    around = Window.orderBy("range")
    previous = F.coalesce(F.lag("range").over(around), F.last("range").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    copies = F.broadcast(firsts.select("first", previous.alias("previous")))
    sent = ranged.join(copies, F.col("key") == F.col("first"), "left").withColumn("to", F.explode(F.when(F.col("previous").isNull(), F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("copy")))).otherwise(F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("copy")), F.struct(F.col("previous").alias("range"), F.lit(True).alias("copy"))))))
    dealt = sent.select("key", "text", "to.range", "to.copy").repartition("range").withColumn("vector", fingerprint(F.col("text")))
    order = Window.partitionBy("range").orderBy("copy", "key", "text")
    return dealt.withColumn("next", F.lead(F.struct("text", "vector")).over(order)).where("not copy").select("key", "text", "vector", F.col("next.text").alias("next_text"), F.col("next.vector").alias("next_vector"))


def edit_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: half of each text replaced by the start of the next one.

    Per row: the text's length, the edited text's digest, both fingerprints, and the
    likeness of the text's to the edited text's and to the next text's. A null text
    is empty. Rows of an equal key follow each other by their texts.
    """
    rows = with_next(df, key, text)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("key", n.cast("long").alias("n_chars"), edited.alias("edited"), "vector", "next_vector")
    rows = rows.withColumn("edited_vector", fingerprint(F.col("edited")))
    rows = rows.withColumns({name: deviations(F.col(v)) for name, v in (("own", "vector"), ("other", "edited_vector"), ("after", "next_vector"))})
    return rows.select(
        F.col("key").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"), as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"),
    )
