"""The corpus pipeline from end to end, on a small made-up corpus."""

from __future__ import annotations

import random

from corpus_pipeline import run
from retentia.llm.tables import fresh_folder

WORDS = "the of and to a in river stone light winter garden music paper window travel morning north glass".split()


def test_every_stage_takes_effect(spark):
    def prose(seed, n=80):
        return " ".join(random.Random(seed).choices(WORDS, k=n))

    passage = prose(5000, 30)
    texts = {k: prose(k) for k in range(120)} | {k: prose(k).replace(" ", "### ") for k in range(200, 280)}
    texts |= {300: texts[7], 301: f"{prose(301)} {passage} {prose(302)}", 302: None, 303: ""}
    folder = fresh_folder(spark, "test-corpus")
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in texts if k < 300], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    places = run(spark, folder).collect()
    kept = {r.doc_id for r in places}
    assert set(range(120)) | {301} <= kept and not kept & {300, *range(200, 280)}
    size = {r.doc_id: r.length for r in places}
    assert size[301] < 2.4 * size[0]
    used = sorted((r.sequence_id, r.offset, r.length) for r in places)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(used, used[1:]))
