"""The pipeline on a small corpus made up for the test, with planted copies, passages and leaks."""

import random

import pytest

import corpus_pipeline
from retailflow.llm.bpe import decode_ids, tokenizer_definition


def sentence(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, sentence(rng, ("aeinrst", "köüzwff")[i % 2], 80), ("aa", "bb")[i % 2], "web") for i in range(60)]
    item, passage = sentence(rng, "aeinrst", 30), sentence(rng, "aeinrst", 55)
    text = {i: t for i, t, *_ in rows}
    rows += [
        (100, text[0], "aa", "web"), (101, text[2] + " more", "aa", "web"),  # an exact and a near copy
        (102, f"{text[4][:200]} {item} {sentence(rng, 'aeinrst', 30)}", "aa", "web"),  # a benchmark item
        (103, f"{sentence(rng, 'aeinrst', 90)} {passage}", "aa", "web"), (104, f"{passage} {sentence(rng, 'aeinrst', 90)}", "aa", "web"),
        (105, None, None, None), (106, "", "aa", "web"), (107, "12 34 !", "aa", "web"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r[1] for r in rows}, passage


def test_planted_rows_go_and_clean_ones_stay(spark, corpus):
    folder, texts, passage = corpus
    found = corpus_pipeline.run(spark, folder)
    ids = next(c for c, kind in found.dtypes if kind.startswith("array"))
    kept = {r.doc_id: r.decoded for r in decode_ids(found, tokenizer_definition(), ids).collect()}
    assert sorted(kept) == [*range(60), 103, 104]
    assert all(kept[i] == texts[i] for i in [*range(60), 103])
    assert kept[104] == texts[104].removeprefix(passage + " ")
