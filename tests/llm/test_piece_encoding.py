"""Piece encoding against the SentencePiece library."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pitchline.llm.piece_encoding import Encoder, decode_documents, encode_documents


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def invented_texts():
    """Texts made up for the test: words, spaces, marks and characters outside the vocabulary."""
    rng = random.Random(5)
    parts = [" ", " ", "  ", "▁", "\n", "\t", "\x00", "a", "th", "ing", "é", "1", "23", "日", "語", "🙂", "𝔘", "--", "http", "://", ".com", "The", "E"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    return texts + ["", " ", " " * 3000, "a" * 3000, "".join(rng.choice("abcdefgh") for _ in range(5000)), "<s>", "<0x41>", "</s> <unk>"]


def test_ids_and_decoded_texts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = invented_texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0), (0, texts[0], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    encoded = encode_documents(table, model, decoded=True)
    found = encoded.selectExpr("doc.doc_id", "ids", "decoded").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    for row in found:
        expected = library.encode(texts[row["doc_id"]]) if row["doc_id"] >= 0 else []
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected)
    again = decode_documents(encoded, model).where("decoded is distinct from row.decoded")
    assert again.count() == 0
    assert encode_documents(table.limit(0), model).count() == 0


def test_any_ids_decode_as_the_library_does(model):
    library, encoder = SentencePieceProcessor(model_proto=model), Encoder(model)
    rng = random.Random(6)
    lists = [[rng.choice([0, 1, 2, 3, 198, 200, 230, 259, 264, 28705, rng.randrange(3, 32000)]) for _ in range(rng.randint(0, 6))] for _ in range(2000)]
    for ids in lists:
        assert encoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids)]
    assert encoder.decode(pa.array([None, [264]], pa.list_(pa.int32()))).to_pylist() == [None, "a"]
