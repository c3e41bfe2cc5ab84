"""Each stage's decisions take effect and clean documents stay; texts are made up for the tests."""

import os
import random

import corpus_pipeline


def test_stages(spark, scratch_dir):
    rng = random.Random(6)
    clean = lambda: " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp") + rng.choice("aeiou") for _ in range(90))
    texts = {i: clean() for i in range(200)}
    passage = clean()
    labels = [(i, 1, 0) for i in range(100)]
    for i in range(100, 140):
        texts[i] += " zworfle"
        labels.append((i, 1, 1))
    for i in range(140, 160):
        texts[i] = texts[i].replace(" ", "$$$ ")
        labels.append((i, 0, 0))
    texts[160] = texts[161] = texts[162] + " end"
    texts[170] += " " + passage
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    save([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save(labels, "doc_id long, quality int, toxic int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    gone = set(range(100, 160)) | {161, 162, 170}
    assert len(set(got) & gone) <= 1 and len(set(texts) - gone - set(got)) <= 4
    assert all(n > 80 for n in got.values())


def test_stages_judge_rows_whatever_their_ids_and_columns(spark, scratch_dir):
    rng = random.Random(7)
    clean = lambda: " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp") + rng.choice("aeiou") for _ in range(90))
    passage, copied = clean(), clean()
    # ids are missing or repeated, and columns have names that the stages use themselves
    rows = [(None, clean(), 1), (None, clean() + " " + passage, 2), (None, None, 3), (5, "", 4), (5, clean(), 5), (5, clean() + " " + passage, 6),
            (1, copied, 7), (1, copied, 8), (None, copied, 9), (None, copied, 10), (6, "too short", 11)]
    documents = spark.createDataFrame([(i, t, n, "x", n, n) for i, t, n in rows],
                                      "doc_id long, text string, row long, document string, gone long, component_id long")
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    save([], "doc_id long, quality int, toxic int", "labels")
    save([(1, passage)], "item_id long, text string", "benchmark")
    kept = {name: stage(spark, documents, scratch_dir) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(df.columns == documents.columns for df in kept.values())
    got = {name: sorted(r.gone for r in df.collect()) for name, df in kept.items()}
    assert got["toxicity"] == list(range(1, 12)) and got["quality"] == [1, 2, 5, 6, 7, 8, 9, 10]
    assert len(got["near duplicates"]) == 8 and len({7, 8, 9, 10} & set(got["near duplicates"])) == 1
    assert got["decontamination"] == [1, 3, 4, 5, 7, 8, 9, 10, 11]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), scratch_dir).count() == 0, name
