"""The corpus pipeline from end to end, on made-up documents with and without language labels."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["tion", "ing", "the", "ous"], "bb": ["keit", "ung", "sch", "lich"]}


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_clean_documents(spark, scratch, labelled):
    rng = random.Random(14)

    def text(lang, n=60):
        word = lambda: "".join(rng.choice("bdfgklmn") + rng.choice(SYLLABLES[lang]) for _ in range(2))
        return " ".join(word() for _ in range(n))

    rows = [(i, text(lang), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 60)]
    item = text("aa", 40)
    copy, leak, secret = (900, rows[0][1], "aa", "s0"), (901, f"{text('aa')} {item}", "aa", "s0"), "password: Zq8rT5kLm2Xw9"
    rows += [copy, leak, (902, f"{text('bb')} {secret}", "bb", "s1")]
    rows = [(i, t, lang if labelled else None, s, len(t)) for i, t, lang, s in rows]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        kept[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    clean = {r[0] for r in rows if r[0] not in (0, 900, 901)}
    assert clean <= kept["secrets"].keys() and 901 not in kept["secrets"]
    assert len({0, 900} & kept["near_duplicates"].keys()) == 1 and 901 in kept["near_duplicates"]
    assert secret[10:] not in kept["secrets"][902] and secret in kept["decontamination"][902]
    assert kept["mix"].keys() <= kept["secrets"].keys() and len(kept["mix"]) > 60
