"""The whole corpus pipeline on a small table. All texts, people and addresses are made up."""

import hashlib

import corpus_pipeline
from tests.llm.test_toxicity import made_up


def test_every_stage_removes_what_it_is_for_and_keeps_the_rest(spark, scratch, monkeypatch):
    rows = made_up(300)
    long = " ".join(f"word{k}" for k in range(80))
    item = " ".join(f"question{k}" for k in range(20))
    special = [
        (1000, "terra grumblax vorpish snarkel grumblax mido vorpish"),
        (1001, long),
        (1002, f"{long} end"),
        (1003, f"terra lonra {item} mido"),
        (1004, "write to jo.fern@mail.example about the sandra lonsto"),
        (1005, None),
        (1006, ""),
    ]
    texts = [(doc_id, text) for doc_id, text, _ in rows] + special
    docs = spark.createDataFrame([(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, toxic) for k, _, toxic in rows], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "new_run_dir", lambda *_: f"{scratch}/run")
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}

    stored = [spark.read.parquet(f"{scratch}/run/{name}") for name, _ in corpus_pipeline.STAGES]
    kept = [{r.doc_id for r in table.select("doc_id").collect()} for table in stored]
    ids = {doc_id for doc_id, _ in special}
    assert [ids - stage for stage in kept] == [{1000}, {1000, 1002}, {1000, 1002, 1003}, {1000, 1002, 1003}, {1000, 1002, 1003}]
    clean = {k for k, _, toxic in rows if not toxic}
    assert len(clean & kept[-1]) >= 0.97 * len(clean)
    assert all(table.columns == docs.columns for table in stored[:-1])
    masked = stored[3].where("doc_id = 1004").first().text
    assert "jo.fern" not in masked and masked.startswith("write to ") and masked.endswith(" about the sandra lonsto")
    assert encoded[1004].decoded_sha256 == hashlib.sha256(masked.encode()).hexdigest()
    assert encoded[1005].n_tokens == encoded[1006].n_tokens == 0
