import math
import random

from pyspark.sql import functions as F

from commerce_spark.llm.toxicity import (Grammar, _weights, labelled_documents, learn_grammar, negation, remove_toxic, reported_speech,
                                         score_toxicity, target)


def test_learned_from_labels(spark, prose):
    # "grunk" and "zorvel" are invented insults, put in anywhere.
    def text(i):
        words = prose(i, 40).split()
        for at in (7, 19, 31) if i % 4 == 0 else ():
            words.insert(at + i % 5, ["grunk", "Zorvel!"][i // 4 % 2])
        return " ".join(words)

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 120] + [(None, 1), (3, None)], "doc_id long, toxic int")
    grammar = learn_grammar(labelled_documents(docs, labels))
    assert grammar[0] == {"grunk", "zorvel"}
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, *grammar).collect()}
    assert all((scores[i] >= 0.7) == bool(x) for i, _, x in rows)
    kept = remove_toxic(docs, *grammar)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(i, t, "x") for i, t, x in rows if not x}


def test_empty_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "ok"), (None, "ok"), (5, "a b " * 200_000)], "doc_id long, text string")
    none = docs.limit(0).withColumn("toxic", F.lit(1))
    grammar = learn_grammar(none)
    assert {r.toxicity < 0.1 for r in score_toxicity(docs, *grammar).collect()} == {True}
    assert remove_toxic(docs, *grammar).count() == 5 and score_toxicity(docs.limit(0), *grammar).count() == 0


def test_who_says_what_to_whom():
    # Made-up clauses with the invented insult "grunk".
    score = lambda text: Grammar({"grunk"}, _weights({})).worst(text)[0]
    assert score("I will kill you") > 0.7 > score("you should not kill them")
    assert score("I will kill you") > score("he said: I will kill you")
    assert score("you are a grunk") > score("a grunk came by") > score("you are not a grunk")
    assert score("they kill. You see it") < 0.9 and score("the drugs kill pain") < 0.1
    # Labels may say that negated insults are as bad: they still count for less.
    labelled = Grammar({"grunk"}, _weights({"Ia": (50, 50), "I": (500, 500), "Ina": (500, 500), "Hna": (90, 90)}))
    assert labelled.worst("you are a grunk")[0] > labelled.worst("a grunk came by")[0] > 0.7
    assert labelled.worst("you are a grunk")[0] > labelled.worst("you are not a grunk")[0]


def paths(machine, symbols, state=None):
    """Everything that a transducer may write for the symbols."""
    state = machine.start if state is None else state
    if not symbols:
        return [[]] if state in machine.final else []
    return [[out, *rest] for read, out, to in machine.arcs[state] if read == symbols[0] for rest in paths(machine, symbols[1:], to)]


def test_equals_a_search_of_all_paths():
    r, weights = random.Random(2), _weights({})
    grammar = Grammar(set(), weights)
    for _ in range(400):
        clause = "".join(r.choices("IHTNR-", [2, 2, 2, 1, 1, 4], k=r.randint(1, 9)))
        written = [z for x in paths(reported_speech(), clause) for y in paths(negation(), x) for z in paths(target(), y)]
        most = max(sum(-math.log(1 - weights[mark]) for mark in way if mark in weights) for way in written)
        assert math.isclose(grammar.clause(clause)[0], most, abs_tol=1e-12)
