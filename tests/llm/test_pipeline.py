"""Every stage of the corpus pipeline, and the whole, on a small corpus. All texts, labels and credentials are made up."""

import random

import pytest

import corpus_pipeline

MARKS = ["zumquat", "vrixxel", "quozzle"]
COLUMNS = "doc_id long, text string, lang string, n_chars long, row string, score double, findings string"
SECRET = "password = Zq81kfn20dkLqpz7"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Plain and toxic documents, copies, a near copy, secrets, nulls and columns that share names with those of the stages."""
    rng = random.Random(3)
    common = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts, labels = {}, []
    for i in range(1200):
        words = [rng.choice(common) for _ in range(60)]
        if i % 4 == 0:
            for _ in range(5):
                words[rng.randrange(60)] = rng.choice(MARKS)
        texts[i] = " ".join(words)
        labels.append((i, int(i % 4 == 0)))
    rows = [(i, t) for i, t in texts.items()]
    near = texts[1].split()
    near[-1] = "changed"
    extra = [(2000, texts[1]), (2001, " ".join(near)), (2, texts[2]), (2002, f"{texts[3]} {SECRET} end"), (2003, None), (2004, ""), (None, "a text without id"), (None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, "en", None if t is None else len(t), "r", 0.5, "f") for i, t in rows + extra]
    spark.createDataFrame(table, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go(spark, corpus):
    docs = documents(spark, corpus)
    kept = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert kept.columns == docs.columns
    left = kept.collect()
    toxic = [r for r in docs.collect() if r.text and any(m in r.text for m in MARKS)]
    assert sum(r in toxic for r in left) <= 0.1 * len(toxic)
    assert len(left) >= docs.count() - len(toxic) - 10


def test_secrets_are_masked(spark, corpus):
    docs = documents(spark, corpus)
    masked = corpus_pipeline.mask_secrets(spark, docs, corpus)
    assert masked.columns == docs.columns
    before, after = (sorted(map(tuple, t.where("doc_id is null or doc_id <> 2002").collect()), key=str) for t in (docs, masked))
    assert before == after
    (row,) = masked.where("doc_id = 2002").collect()
    assert "Zq81kfn20dkLqpz7" not in row.text and row.text.endswith("> end") and row.n_chars == len(row.text)


def test_every_document_is_packed(spark, corpus):
    docs = documents(spark, corpus)
    pieces = corpus_pipeline.pack(spark, docs, corpus).collect()
    assert sorted((r.doc_id for r in pieces if r.piece == 0), key=str) == sorted((r.doc_id for r in docs.collect()), key=str)
    fills = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 2048


def test_whole_run(spark, corpus):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, corpus).select("doc_id").distinct().collect()}
    assert not ids & {2000, 2001} and {1, 2, 5, 2003, 2004, None} <= ids
    assert len(ids & set(range(0, 1200, 4))) <= 30


def test_empty_corpus(spark, corpus, tmp_path):
    documents(spark, corpus).where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
