"""All stages of the corpus pipeline on a small corpus.  Texts and insults are made up for the test."""

import random

import corpus_pipeline
from waitlens.plans.session import checkpoint_root


def test_each_stage_removes_its_documents(spark, tmp_path):
    rng = random.Random(9)

    def text(n=60):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, base = text(30), text(200)
    clean = {i: text() for i in range(1, 60)}
    toxic = {i: f"{text(20)} grumphwit {text(20)}" for i in range(100, 130)}
    planted = {200: clean[5], 201: clean[5] + " ", 210: base, 211: base + " more", 220: f"{text()} {item} {text()}", 230: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in (clean | toxic | planted).items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in (clean | toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    checkpoint_root(spark)
    docs, left = corpus_pipeline.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        left[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert left["toxicity"] == set(clean) | set(planted)
    assert left["toxicity"] - left["exact_copies"] <= {200, 201} and len(left["exact_copies"] & {5, 200, 201}) <= 2
    assert left["near_copies"] == set(clean) | {210, 220, 230}
    assert left["decontamination"] == left["packing"] == set(clean) | {210, 230}
