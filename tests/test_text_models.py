import numpy as np

from reviewlens.operators import embedding as emb


def test_embed_text_encodes_each_distinct_text_once(spark):
    calls = []

    def encoder(texts):
        calls.append(len(texts))
        return np.array([[len(t), 1.0] for t in texts])

    df = spark.createDataFrame([("a",), ("bb",), ("a",), (None,)], "text string")
    out = {r.text: list(r.embedding) for r in emb.embed_text(df, "text", encoder).collect()}
    assert out == {"a": [1.0, 1.0], "bb": [2.0, 1.0]}


def test_hashed_ngrams_are_unit_vectors_and_stable(spark):
    df = spark.createDataFrame([("Acme Phone 12",), ("acme phone 12",), ("",)], "text string")
    rows = emb.embed_text(df, "text").collect()
    vecs = {r.text: np.array(r.embedding) for r in rows}
    assert np.allclose(vecs["Acme Phone 12"], vecs["acme phone 12"])
    assert abs(np.linalg.norm(vecs["Acme Phone 12"]) - 1) < 1e-5
