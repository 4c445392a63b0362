import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_spark.llm.language import fit_languages, predict_languages
from commerce_spark.llm.pieces import Pieces, default_model
from commerce_spark.llm.tokens import decode_ids, encode_checked, encode_texts


@pytest.fixture(scope="module")
def pieces():
    return Pieces(default_model())


def segmentations(word, known):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in known or size == 1:
            for rest in segmentations(word[size:], known):
                yield [word[:size], *rest]


def test_best_and_sum_equal_all_segmentations(pieces):
    known = {pieces.texts[i]: s for i, s in zip(pieces.ids, pieces.scores)}
    chances = np.exp(pieces.scores)[:, None]
    for word in ["▁theouing", "▁ciónment", "▁größer", "▁x\u0001yabc", "▁", "▁\U000F0000a"]:
        ways = [[known.get(p, pieces.unknown) for p in way] for way in segmentations(word, known)]
        codes = pieces.codes([word, word])
        found = pieces.best(codes)[1]
        assert math.isclose(max(map(sum, ways)), sum(known[pieces.texts[i]] if i >= 0 else pieces.unknown for i in found))
        ways = [math.prod(math.exp(known[p]) if p in known else 1e-9 for p in way) for way in segmentations(word, known)]
        extra = sum(c in known for c in word)
        total = math.exp(pieces.log_likelihoods(codes, chances, 1e-9)[0, 0])
        assert math.isclose(total, sum(ways), rel_tol=1e-4 * (1 + extra))


def test_round_trip(spark):
    r = random.Random(1)
    parts = ["the", " ", "  ", "\n", "\t", "▁", "é", "ß", "日本語", "😀", "Größe", "\r\n", "​", "x" * 40, "1234", "<0x41>", "<s>", "\0"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(300)] + [None, "", " ", "the the " * 9000, "z" * 5000]
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = {x.doc_id: x for x in encode_checked(frame).collect()}
    assert all(r.exact for r in rows.values())
    assert rows[300].ids is None and rows[301].ids == [] and rows[301].n_tokens == 0
    back = decode_ids(encode_texts(frame)).collect()
    assert [x.text for x in sorted(back, key=lambda x: x.doc_id)] == texts


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    got = predict_languages(docs.where(held), *fit_languages(docs.where(~held)), ("doc_id", "lang")).where("lang_pred != 'und'").collect()
    assert np.mean([x.lang == x.lang_pred for x in got]) > 0.95


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 !?", "en"), (None, "word", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert sorted((x.lang_pred, x.score) for x in predict_languages(docs, *model).collect())[1:] == [("und", 0.0)] * 3
    assert predict_languages(docs.limit(0), *fit_languages(docs.limit(0))).count() == 0
