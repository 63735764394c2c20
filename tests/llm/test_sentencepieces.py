import os
import random
import time

import pytest
import sentencepiece

from shopflow.llm.sentencepieces import MODEL_FILE, PieceTable, TextEncoder, with_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

# Made-up texts for the tests.
TEXTS = ["", " ", "a", " a  b\n c\t▁x ", "Hello, world! 123,456.789", "naïve café 東京 \U0001F600\U0001F600", "\n\n", "a\0b \0", "aaaaaaaaaaaaaaa" * 40,
         " " * 50 + "x", "trailing   ", "\r\n\x0b", "don't stop" * 300, "東京都" * 900, "é ﬁ ​."]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def split(ids, counts):
    at, out = 0, []
    for n in counts:
        out.append(ids[at:at + n].tolist())
        at += n
    return out


def test_ids_match_the_library(model, spark, data_dir):
    rng = random.Random(2)
    letters = "abcdefghi nstr  éüß.,\n|*0123"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(400)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").where("text is not null").collect()]
    encoder = TextEncoder(PieceTable(MODEL))
    got = split(*encoder.encode(texts[:100])) + split(*encoder.encode(texts[100:]))
    assert got == model.encode(texts)


def test_long_words_take_time_in_proportion(model):
    """Made-up words of common and of rare characters, without a break."""
    rng = random.Random(5)
    texts = ["".join(map(chr, (rng.randrange(0x4E00, 0x9FFF) for _ in range(100_000)))), "".join(rng.choice("etaoinshr") for _ in range(100_000)), "的一是" * 50_000]
    encoder = TextEncoder(PieceTable(MODEL))
    encoder.encode(["start"])
    start = time.process_time()
    got = split(*encoder.encode(texts))
    assert time.process_time() - start < 15 and got == model.encode(texts)


def test_round_trip_in_a_table(spark, model):
    texts = [None, *TEXTS, *TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in with_ids(docs, MODEL).collect()}
    assert got[0].ids is None and got[0].restored is None and got[1].ids == []
    for i, text in enumerate(texts[1:], 1):
        assert got[i].ids == model.encode(text) and got[i].n_ids == len(got[i].ids)
        assert got[i].restored == ("▁" not in text)
    assert with_ids(docs.limit(0), MODEL).count() == 0
