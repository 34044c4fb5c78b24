"""The suffix-array encoder against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
from sentencepiece import SentencePieceProcessor

from starsift.llm.sentence_pieces import PieceModel, decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoder_equals_library(model_file):
    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "tion", "aaaa", "é", "ción", "ß", "zz", "0", "12", ".", "!!", "中文", "\U0001f600", "\t", "\0", "er", "in", "International", "----", "=="]
    texts = ["", " ", "a", "Hello  world \n x", "a" * 50, " " * 70 + "x", "e\u0301"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    mine, library = PieceModel(model_file), SentencePieceProcessor(model_file=model_file)
    for text, ids in zip(texts, mine.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert mine.decode(ids) == text


def test_many_new_words_are_encoded_in_little_memory(model_file):
    model = PieceModel(model_file)
    text = " ".join(f"w{i * 7919}" for i in range(100_000))  # made-up words, none twice
    tracemalloc.start()
    model.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6, peak


def test_round_trip_of_a_table(spark, model_file):
    rows = [(1, "Some text.", 1), (2, None, 2), (3, "", None), (3, "", None), (4, "very long " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    encoded = encode_documents(docs, model_file)
    back = decode_documents(encoded, model_file)
    assert sorted((r.doc_id, r.text or "", r.decoded or "") for r in back.collect()) == sorted((i, t or "", t or "") for i, t, _ in rows)
    assert encoded.where("text is null").first().pieces is None
    assert encode_documents(docs.limit(0), model_file).count() == 0
