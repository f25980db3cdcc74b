"""The piece encoder against the library's own encoder. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from lanecast.llm import sentence_pieces


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.load(sentence_pieces.model_file())


def test_ids_equal_the_librarys(model):
    rng = random.Random(5)
    texts = ["", " ", "\n", "<s> </s> <0x0A>", "naïve 中文 🙂\ttwo  spaces ", "▁x ▁", "a" * 5000, "ab" * 3000, "0" * 999]
    texts += [" " * n + w for n in range(0, 70, 3) for w in ("", "the", "\n")]
    texts += ["".join(rng.choice("ab \nthein▁é日́<0>/s") for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(200))) for _ in range(500)]
    for t in texts:
        ids = model.encode(t)
        assert ids.tolist() == model.library.encode(t, add_bos=True, add_eos=True), t
        assert model.decode(ids) == model.library.decode(ids.tolist())


def test_going_back_over_several_pieces(model):
    """Every split that the encoder gives is the one that merging the whole text gives."""
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choice("estranion") for _ in range(rng.randrange(1, 40)))
        assert model.pieces(text) == model.merged(text)


def test_columns_of_any_table(spark, model):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (None, None, None), (2, "", ""), (3, "word" * 9000, "_")]
    table = spark.createDataFrame(rows, "id long, text string, n_tokens string")
    path = sentence_pieces.model_file()
    out = table.select("*", sentence_pieces.piece_ids("text", path).alias("ids"), sentence_pieces.round_trip("text", path).alias("trip"))
    for r in out.collect():
        want = model.library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.ids == want
        packed = np.array(want, "<u4").tobytes()
        decoded = model.library.decode(want).encode()
        assert tuple(r.trip) == (len(want), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())
    assert out.count() == len(rows) and out.where("false").collect() == []


def test_documents(spark, odd):
    found = sentence_pieces.piece_round_trips(spark, odd)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
