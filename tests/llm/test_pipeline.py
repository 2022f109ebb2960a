import random

import corpus_pipeline
from corpora import SCHEMA, odd_texts, rows, sentence


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(21)
    clean = [sentence(rng, 60, 9999) for _ in range(150)]
    item, notice = sentence(rng, 30, 9999), sentence(rng, 12, 9999)
    toxic = [f"{sentence(rng, 30, 9999)} vile nasty foul {sentence(rng, 9, 9999)}" for _ in range(60)]
    near = [f"{clean[0]} {w}" for w in ("one", "two two")]
    texts = clean + toxic + near + [f"{x}\n{notice}" for x in (sentence(rng, 40, 9999), sentence(rng, 40, 9999))]
    texts += [f"{sentence(rng, 50, 9999)} {item} {sentence(rng, 50, 9999)}", *odd_texts()]
    docs = rows(texts)
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(150 <= i < 210)) for i in range(0, 210, 2)], "doc_id long, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    kept = {r.doc_id: r for r in out.collect()}
    assert set(range(1, 150)) <= set(kept) and not set(range(150, 210)) & set(kept)
    assert len({0, 210, 211} & set(kept)) == 1
    assert sum(notice in (r.text or "") for r in kept.values()) == 1
    assert item not in kept[214].text and kept[214].n_chars == len(kept[214].text)
