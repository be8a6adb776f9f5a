"""Toxicity on small made-up texts: learned stems, the clause grammar and odd rows."""

from __future__ import annotations

import random

from possum.llm.toxicity import GRAMMAR, ToxicityModel, toxicity_score, train_toxicity


def test_learns_stems_and_scores_odd_rows(spark):
    rng = random.Random(3)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    text = lambda bad: " ".join(rng.choice(plain) for _ in range(30)) + (f". You {bad}er and {bad}ing. Such {bad}s" if bad else "")
    rows = [(text("blorg" if i % 4 == 0 else ""), int(i % 4 == 0), 0.5) for i in range(400)]
    labelled = spark.createDataFrame(rows + [(None, 1, 0.0), ("x", None, 0.0)], "text string, toxic int, score double")
    model = train_toxicity(labelled)
    assert "blor*" in model.stems and not any(s.startswith("word") for s in model.stems)
    new = spark.createDataFrame([("A new blorgest thing, you blorgish blorg",), (text(""),), ("",), (None,)], "text string")
    scores = [r.score for r in new.select(toxicity_score(new, model).alias("score")).collect()]
    assert scores[0] >= 0.7 and max(scores[1:]) < 0.2 and scores[2] == scores[3]
    nothing = train_toxicity(labelled.limit(0))
    assert nothing.score("blorg") < 0.01 and new.limit(0).select(toxicity_score(new, nothing)).count() == 0


def test_composed_grammar_weighs_the_clause():
    model = ToxicityModel({"blorg": 2.0})
    weight = lambda clause: model.clause_weight(clause.split())
    assert weight("a blorg") == 2.0 and weight("a b c") == 0
    assert weight("you blorg") > weight("blorg") > weight("not blorg") > weight("they said not blorg")
    assert len(GRAMMAR.scale) == 32


def test_threats_made_of_common_words_count(spark):
    model = ToxicityModel({"blorg": 2.0})
    weight = lambda clause: model.clause_weight(clause.split())
    assert weight("i will hurt you") == weight("you i will hurt") / 1.25 > weight("i will not hurt you") > 0
    assert weight("my feet hurt") == weight("i will call you") == 0
    rng = random.Random(4)
    text = lambda end: " ".join(rng.choice(["ba", "ce", "di", "fo"]) for _ in range(30)) + ". " + end
    ends = ["You blorg", "My feet hurt. I will call you", "My feet hurt. I will call you", "Good day"]
    insults = spark.createDataFrame([(text(ends[i % 4]), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    learned = train_toxicity(insults)
    assert "hurt" not in learned.stems
    assert learned.score(text("I will hurt you")) >= 0.7 and learned.score(text(ends[1])) < 0.2
    harmless = spark.createDataFrame([(text("It may hurt you"), 0) for _ in range(200)], "text string, toxic int")
    assert train_toxicity(insults.union(harmless)).score(text("It may hurt you")) < 0.2
