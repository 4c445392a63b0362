"""Tell the language of a text from unigrams of subword pieces.

Each language has its own probabilities for the pieces of one fixed public vocabulary. A word's
probability is the sum over all its segmentations, found by a forward pass, so no segmentation
has to be chosen. A text's score is the sum over all its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_spark.llm.pieces import Pieces, Remembered, by_length, default_model

#: Documents of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN_CHARACTER = 1e-7
WORDS = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return ["▁" + w for w in WORDS.findall(text.lower())] if text else []


def fit_languages(labelled: DataFrame, model_file: str | None = None) -> tuple[list[str], Pieces, np.ndarray]:
    """Languages, vocabulary, and the pieces' probabilities in each language, from (text, lang).

    Every place where a piece occurs in a word counts, whatever the segmentation."""
    pieces = Pieces(model_file or default_model())
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(SAMPLE_PER_LANGUAGE / sizes[k]))]) if sizes else None
    counts = np.full((len(pieces.keys), len(languages)), 0.05)
    if languages:
        picked = rows.where(F.rand(7) < share[F.col("lang")]) \
            .limit(2 * SAMPLE_PER_LANGUAGE * len(languages))
        words = {k: Counter() for k in languages}
        for lang, text in picked.toLocalIterator():
            words[lang].update(_words(text))
        for column, lang in enumerate(languages):
            for places, block in by_length(found := list(words[lang])):
                weight = np.array([words[lang][found[i]] for i in places], float)
                for _, _, of, at in pieces.found(pieces.codes(block)):
                    np.add.at(counts[:, column], at, weight[of])
    return languages, pieces, counts / counts.sum(axis=0)


def predict_languages(docs: DataFrame, languages: list[str], pieces: Pieces, chances: np.ndarray,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in ``keep``, lang_pred and score, the probability of that language.

    Texts that are null or have no letter get ``und`` and score 0, as does everything when no
    language was learned. Of equally likely languages, the first by name wins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def score(words: list[str]) -> list[np.ndarray]:
            found = np.zeros((len(words), len(languages)))
            for places, block in by_length(words, 1 << 18):
                found[places] = pieces.log_likelihoods(pieces.codes(block), chances, UNKNOWN_CHARACTER)
            return list(found)

        known = Remembered(score)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                best, scores = [], []
                for words in known.look_up([_words(t) for t in part.column("scored_text").to_pylist()]):
                    if not words or not languages:
                        best.append("und")
                        scores.append(0.0)
                        continue
                    total = np.sum([known.values[w] for w in words], axis=0)
                    top = int(np.argmax(total))
                    best.append(languages[top])
                    scores.append(float(1 / np.exp(np.minimum(total - total[top], 0)).sum()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(*[F.col(c) for c in keep], F.col("text").cast("string").alias("scored_text"))
    return rows.mapInArrow(run, rows.drop("scored_text").schema.add("lang_pred", "string").add("score", "double"))
