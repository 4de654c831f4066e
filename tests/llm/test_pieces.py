"""Encoding against the SentencePiece library, and exact round trips."""

import os
import random
import struct

import pyarrow as pa
import pytest

from vitrine.llm.pieces import MODEL_FILE, decode_batch, decode_texts, default_model, encode_batch, encode_texts, encoder_for, \
    read_vocabulary

TEXTS = [None, "", " ", "  a  b\n\tc ", "x" * 3000, "é ñandú 漢字かな 🎉 \u0000 　z", "1234 5,678.9 --- ==",
         "The  quick   brown    fox      jumps          over " + " " * 45 + "dogs", "\n\n\n    def f(x):\n        return x"]


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_refuses_a_model_with_probabilities(model):
    score = lambda x: b"\x15" + struct.pack("<f", x)
    assert score(-500) in model
    with pytest.raises(ValueError, match="byte-pair"):
        read_vocabulary(model.replace(score(-500), score(-500.25), 1))


def library_ids(texts):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return [None if t is None else library.encode(t) for t in texts]


def test_equals_library(model, small_dir):
    import pyarrow.parquet as pq
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("aeinorst hlE.1é ", k=rng.randint(1, 60))) for _ in range(3000)]
    texts += pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    ids = encode_batch(pa.array(texts), encoder_for(model))
    assert ids.to_pylist() == library_ids(texts)
    assert decode_batch(ids, encoder_for(model).vocabulary).to_pylist() == texts


def test_frames(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + ["a▁b"])], "doc_id int, text string, n_tokens string")
    encoded = encode_texts(docs, model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].token_ids for i in range(len(TEXTS))] == library_ids(TEXTS)
    assert [rows[i].restored for i in sorted(rows)] == [True] * len(TEXTS) + [False]
    assert {r.doc_id: r.text for r in decode_texts(encoded, model).collect()} == dict(enumerate(TEXTS + ["a b"]))
    assert encode_texts(docs.limit(0), model).collect() == []
