"""The chain from raw documents to shards, stage by stage, on made-up documents."""

import random

import corpus_pipeline

INSULTS = ["blorfer", "snargle", "zwockel"]
VOCABULARY = "and for is of that the this was with road tree lake hill stone bird cloud river field house door lamp".split()


def test_every_stage_takes_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    sentence = lambda n: " ".join(rng.choice(VOCABULARY) + ("." if j % 9 == 8 else "") for j in range(n))
    item = " ".join(f"question{k}" for k in range(30))
    texts = {i: sentence(80) for i in range(400)}
    junk, toxic, copies, leaks = range(0, 400, 8), range(1, 400, 8), range(2, 400, 40), range(3, 400, 40)
    for i in junk:
        texts[i] = " ".join(w + "***" for w in texts[i].split())
    for i in toxic:
        texts[i] += " " + " ".join(rng.sample(INSULTS, 2))
    for i in copies:
        texts[i + 2] = texts[i] + " end"
    for i in leaks:
        texts[i] += " " + item
    rows = [(i, t, "en", f"s{i % 3}", len(t), "clash") for i, t in texts.items()] + [(1000, None, None, None, None, None), (1001, "", None, None, None, None)]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in junk), int(i in toxic)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    ids = lambda table: {r.doc_id for r in table.select("doc_id").collect()}
    clean = set(range(400)) - {*junk, *toxic}
    expected = [clean, clean - {i + 2 for i in copies}, clean - {i + 2 for i in copies} - set(leaks)]
    for (name, stage), left in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns, name
        assert len(ids(kept) - {1000, 1001} ^ left) <= 4 and ids(kept) - {1000, 1001} <= left | set(range(240, 400)), name
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(shards.columns) and shards.where("shard is null").isEmpty()
    assert ids(shards) <= ids(kept) and len(ids(shards)) > len(ids(kept)) / 2
