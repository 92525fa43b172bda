"""Every stage of the pipeline as it is wired, on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SOUNDS = {"aa": ["ba", "ko", "tu", "mi"], "bb": ["ést", "lün", "ra", "gö"]}
INSULTS = ["snotwick", "grubbler", "mudface", "dunghead"]  # stand for slurs


def prose(rng, lang, n=80):
    return ["".join(rng.choices(SOUNDS[lang], k=rng.randint(2, 5))) for _ in range(n)]


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        lang = "ab"[i % 2] * 2
        text, toxic = prose(rng, lang), i % 5 == 0
        for place in rng.sample(range(80), 8) if toxic else ():
            text[place] = rng.choice(INSULTS)
        rows.append((i, " ".join(text), lang, "web", 0))
        labels.append((i, 1, int(toxic)))
    item = " ".join(prose(rng, "aa", 40))
    copy = rows[1][1].split()
    copy[40] = "baba"
    planted = {"language": [(1000, "12 34 !?", "aa", "web", 0), (1001, None, None, None, None)],
               "near_dedup": [(1002, " ".join(copy), "bb", "web", 0)],
               "decontamination": [(1003, f"{rows[2][1]} {item}", "aa", "web", 0)]}
    rows += [row for found in planted.values() for row in found]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    gone = {name: {row[0] for row in found} for name, found in planted.items()} | {"toxicity": set(range(0, 600, 5)), "tokens": set()}
    left = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or kept.columns == docs.columns
        left -= gone[name]
        assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(left), name
        docs = kept
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(docs.collect())
