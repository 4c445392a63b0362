"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Every word becomes one symbol: insult, threat, target, negation, reported speech or other. Small
transducers then rewrite a clause in turn: one marks what is only reported, one what is negated, and one
what is aimed at somebody, which it may have to guess before the target comes. Composed, they are one
transducer. Each marked insult or threat has a weight, and the path of most weight scores the clause; a
text is as toxic as its worst clause. Insults and weights are learned from labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Hashable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 8000
#: What an insult needs: toxic texts, different words before it, and at most so many clean texts for a hundred toxic ones.
LEAST_TEXTS, LEAST_PLACES, CLEAN_PERCENT = 3, 5, 1
THRESHOLD = 0.7

WORDS = {
    "T": "you your yourself he she they him her them du dich dir euch vous toi ustedes usted",
    "N": "not never isn't don't no nicht kein keine nie pas jamais nunca",
    "R": "said says called calls wrote quoted claims sagte schrieb écrit dijo",
    "H": "kill murder hurt destroy strangle umbringen töten tuer matar",
}
#: Words after a negation that it covers; words between a target and what is aimed at it, if it comes before or after.
NEGATED_WORDS, TARGET_BEFORE, TARGET_AFTER = 3, 5, 3
#: Weight of an insult (I) or threat (H), aimed (a) or not, before labels are seen. What is negated (n) or
#: reported (r) has this share of it, and never more than the second share, whatever the labels say.
WEIGHTS = {"Ia": 0.95, "I": 0.85, "Ha": 0.8, "H": 0.05}
SHARES, MOST_SHARES = {"n": 0.5, "r": 0.6}, {"": 0.97, "n": 0.9, "r": 0.9}
_PRIOR_DOCUMENTS, _NOTHING = 1, 0.02
_HELD = 50_000
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
#: Of a longer run of other words, the grammar cannot tell the length.
_FAR = max(NEGATED_WORDS, TARGET_BEFORE, TARGET_AFTER)
_OTHERS = re.compile(f"-{{{_FAR},}}")


class Transducer(NamedTuple):
    """By state, arcs: symbol read, symbol written, next state. A path ends in a final state."""

    start: Hashable
    arcs: dict[Hashable, list[tuple[str, str, Hashable]]]
    final: set


def reported_speech() -> Transducer:
    """Marks insults and threats after a word like "said" with r, to the end of the clause."""
    same = [(x, x) for x in "IHTN-"]
    return Transducer(0, {0: [(x, y, 0) for x, y in same] + [("R", "-", 1)],
                          1: [(x, x + "r" if x in "IH" else y, 1) for x, y in same] + [("R", "-", 1)]}, {0, 1})


def negation() -> Transducer:
    """Marks what the words after a negation say with n, unless it is reported anyway."""
    def arcs(left: int) -> list:
        then = max(0, left - 1)
        return [("N", "-", NEGATED_WORDS), *((x, x, then) for x in ("T", "-", "Ir", "Hr")),
                *((x, x + "n" * (left > 0), then) for x in "IH")]

    return Transducer(0, {left: arcs(left) for left in range(NEGATED_WORDS + 1)}, set(range(NEGATED_WORDS + 1)))


def target() -> Transducer:
    """Marks what is aimed at somebody with a. States above 0: so many words on, the last target still counts;
    below 0: a target has to follow within so many words."""
    marks = [x + y for x in "IH" for y in ("", "n", "r")]
    arcs = {0: [(x, x, 0) for x in marks] + [(x, x + "a", -TARGET_AFTER) for x in marks]}
    for left in range(1, TARGET_BEFORE + 1):
        arcs[left] = [(x, x + "a", left - 1) for x in marks]
    for left in range(1, TARGET_AFTER + 1):
        arcs[-left] = [(x, x + "a", 1 - left) for x in marks if left > 1]
    for state, out in arcs.items():
        out.append(("T", "-", TARGET_BEFORE))
        if state != -1:
            out.append(("-", "-", state - (state > 0) + (state < 0)))
    return Transducer(0, arcs, set(range(TARGET_BEFORE + 1)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that writes what ``second`` makes of what ``first`` writes."""
    start = first.start, second.start
    arcs, todo = {}, [start]
    while todo:
        if (state := todo.pop()) not in arcs:
            arcs[state] = [(x, z, (one, two)) for x, y, one in first.arcs[state[0]] for read, z, two in second.arcs[state[1]] if read == y]
            todo += [to for _, _, to in arcs[state]]
    return Transducer(start, arcs, {s for s in arcs if s[0] in first.final and s[1] in second.final})


def _evidence(weight: float) -> float:
    return -math.log(1 - weight)


class Grammar:
    """Scores clauses and texts, given the insults and the weight of each mark."""

    def __init__(self, insults: set[str], weights: dict[str, float]):
        machine = compose(compose(reported_speech(), negation()), target())
        numbers = {state: i for i, state in enumerate(machine.arcs)}
        self.start, self.final = numbers[machine.start], {numbers[s] for s in machine.final}
        self.arcs = [{} for _ in numbers]
        for state, arcs in machine.arcs.items():
            for x, y, to in arcs:
                self.arcs[numbers[state]].setdefault(x, []).append((_evidence(weights[y]) if y in weights else 0.0, y, numbers[to]))
        self.known = {w: s for s, words in WORDS.items() for w in words.split()} | dict.fromkeys(".!?;\n", ".")
        self.insults = insults
        self.symbols: dict[str, str] = {}
        self.clauses: dict[str, tuple[float, frozenset[str]]] = {}

    def clause(self, symbols: str) -> tuple[float, frozenset[str]]:
        """Evidence of the path of most weight, and its marks."""
        paths = {self.start: (0.0, frozenset())}
        for symbol in symbols:
            further: dict[int, tuple[float, frozenset[str]]] = {}
            for state, (so_far, marks) in paths.items():
                for weight, mark, to in self.arcs[state].get(symbol, ()):
                    if to not in further or so_far + weight > further[to][0]:
                        further[to] = so_far + weight, marks | {mark} if weight else marks
            paths = further
        return max((paths[s] for s in paths if s in self.final), key=lambda p: p[0])

    def _symbol(self, word: str) -> str:
        if len(self.symbols) > _HELD:
            self.symbols.clear()
        symbol = self.symbols[word] = "I" if word in self.insults else self.known.get(word, "-")
        return symbol

    def worst(self, text: str | None) -> tuple[float, set[str]]:
        """Score of a text, from 0 to 1, and the marks of all its clauses."""
        known, most, marks = self.symbols, 0.0, set()
        symbols = "".join([known.get(w) or self._symbol(w) for w in _TOKEN.findall(text.lower())]) if text else ""
        for clause in symbols.split(".") if "I" in symbols or "H" in symbols else ():
            if "I" in clause or "H" in clause:
                clause = _OTHERS.sub("-" * _FAR, clause)
                if clause not in self.clauses:
                    if len(self.clauses) > _HELD:
                        self.clauses.clear()
                    self.clauses[clause] = self.clause(clause)
                evidence, found = self.clauses[clause]
                most = max(most, evidence)
                marks |= found
        return 1 - (1 - _NOTHING) * math.exp(-most), marks


def _weights(seen: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The weight of each mark, from the number of documents that have it and of the toxic ones among them."""
    weights: dict[str, float] = {}

    def learned(mark: str, prior: float, most: float) -> None:
        n, toxic = seen.get(mark, (0, 0))
        weights[mark] = min((toxic + _PRIOR_DOCUMENTS * prior) / (n + _PRIOR_DOCUMENTS), most)

    for kind in "IH":
        learned(kind + "a", WEIGHTS[kind + "a"], 0.99)
        learned(kind, WEIGHTS[kind], MOST_SHARES[""] * weights[kind + "a"])
        for how, share in SHARES.items():
            for aim in ("a", ""):
                learned(kind + how + aim, share * WEIGHTS[kind + aim], MOST_SHARES[how] * weights[kind + aim])
    return weights


def learn_insults(labelled: DataFrame) -> set[str]:
    """Words that tell toxic texts, from (text, toxic).

    An insult turns up in several toxic texts and behind many different words. A word that toxic
    texts merely share, as near copies do, keeps its neighbours and stays out."""
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = labelled.select(F.xxhash64("text").alias("id"), "toxic", letters.alias("words")) \
        .select("id", "toxic", F.explode(F.array_distinct(F.transform(
            "words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("words", i - 1)).alias("before"))))).alias("w")) \
        .select("id", (F.col("toxic") == 1).alias("toxic"), "w.*").where("length(word) >= 3")
    telling = words.where("toxic").groupBy("word").agg(F.count_distinct("id").alias("texts"), F.count_distinct("before").alias("places")) \
        .where((F.col("texts") >= LEAST_TEXTS) & (F.col("places") >= LEAST_PLACES))
    clean = words.where("NOT toxic").select("id", "word").distinct().join(telling.select("word"), "word", "left_semi") \
        .groupBy("word").agg(F.count("*").alias("clean"))
    found = telling.join(clean, "word", "left").where(100 * F.coalesce("clean", F.lit(0)) <= CLEAN_PERCENT * F.col("texts"))
    return {r.word for r in found.select("word").toLocalIterator()}


def learn_grammar(labelled: DataFrame) -> tuple[set[str], dict[str, float]]:
    """Insults and the weights of marks from (text, toxic) of a bounded sample. Rows without text or label are left out."""
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select(F.col("text").cast("string"), "toxic")
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = rows.sample(share, seed=5).dropDuplicates(["text"]).checkpoint()
    insults = learn_insults(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, _weights({}))
        for batch in batches:
            found = [(mark, toxic.as_py()) for text, toxic in zip(*batch.columns) for mark in grammar.worst(text.as_py())[1]]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([int(f[1] == 1) for f in found], pa.int64())],
                                             ["mark", "toxic"])

    seen = {r.mark: (r.n, r.toxic) for r in sample.mapInArrow(run, "mark string, toxic long").groupBy("mark")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    return insults, _weights(seen)


def _scored(grammar: Grammar, batch: pa.RecordBatch) -> list[float]:
    return [grammar.worst(text.as_py())[0] for text in batch.column(batch.schema.get_field_index("text"))]


def score_toxicity(docs: DataFrame, insults: set[str], weights: dict[str, float]) -> DataFrame:
    """``docs`` with toxicity, from 0 to 1, that of the worst clause of the whole text, in place of any column of
    that name. Null and empty texts, and those without insult or threat, have 0.02. Repeated rows each get a score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_scored(grammar, batch), pa.float64())], [*batch.schema.names, "toxicity"])

    return docs.drop("toxicity").mapInArrow(run, docs.drop("toxicity").schema.add("toxicity", "double"))


def remove_toxic(docs: DataFrame, insults: set[str], weights: dict[str, float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``. Null and empty texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, weights)
        for batch in batches:
            yield batch.filter(pa.array([score < threshold for score in _scored(grammar, batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and toxic of the documents that have a label; of several labels the worst counts."""
    return docs.select("doc_id", "text").join(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
