"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A word list of insults and threats, by word stem, is learned from labelled
texts. Words of a clause become symbols: an insult or threat with its weight,
a target (the person addressed), a negation, or a word of reported speech.
Small transducers follow one of these each; composed, they form one machine
that walks a clause and weighs its insults and threats by what surrounds them.
A threat with a target counts even if its words are common in clean texts.
A text's score is a logistic function of its matched clauses, fitted on the
same labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import product
from math import exp, log, log1p
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.components import settle

# Function words of English, French, German and Spanish that change what an insult means.
TARGETS = frozenset("you your yours yourself u tu toi te vous votre du dich dir dein deine ihr euch tú vosotros usted ustedes".split())
NEGATIONS = frozenset("not never no nobody isn't aren't don't ne pas jamais nicht kein keine nie nunca ningún jamás".split())
REPORTS = frozenset("said says say called calls wrote quote quoted reported dit disait sagte sagt nannte dijo dice llamó".split())
THREATS = frozenset("kill hurt destroy beat shoot burn stab tuer frapper töten schlagen matar golpear".split())

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.!?;\n]+")
STEM = 4  # letters of the shortest stem


@dataclass
class Transducer:
    """Finite-state machine over symbols; a state scales the weight of insults and threats read in it.

    ``aims`` counts what a state has read of a threat and its target; at 2 the threat is a match.
    """

    moves: dict[tuple[int, str], int]
    scale: list[float]
    aims: tuple[int, ...] = (0, 0)

    def compose(self, other: Transducer) -> Transducer:
        """The machine that runs both at once, multiplies their scales and adds their aims."""
        width = len(other.scale)
        symbols = {s for _, s in self.moves} | {s for _, s in other.moves}
        pairs = list(product(range(len(self.scale)), range(width)))
        moves = {
            (a * width + b, s): self.moves.get((a, s), a) * width + other.moves.get((b, s), b) for a, b in pairs for s in symbols
        }
        return Transducer(moves, [self.scale[a] * other.scale[b] for a, b in pairs], tuple(self.aims[a] + other.aims[b] for a, b in pairs))


# Each machine starts in state 0 and keeps its state on symbols that it has no move for.
INSULT = Transducer({(0, "insult"): 1}, [1.0, 1.0])
THREAT = Transducer({(0, "threat"): 1}, [1.0, 1.25], (0, 1))
TARGET = Transducer({(0, "target"): 1}, [1.0, 1.25], (0, 1))
NEGATION = Transducer({(0, "negation"): 1, (1, "insult"): 0, (1, "threat"): 0}, [1.0, 0.75])
REPORTED = Transducer({(0, "report"): 1}, [1.0, 0.75])
GRAMMAR = INSULT.compose(THREAT).compose(TARGET).compose(NEGATION).compose(REPORTED)


@dataclass
class ToxicityModel:
    """Learned stems with their weights, and the logistic function over clause features."""

    stems: dict[str, float]
    factors: list[float] = field(default_factory=lambda: [0.0] * 6)
    grammar: Transducer = field(default_factory=lambda: GRAMMAR)

    def __post_init__(self) -> None:
        self.opens = frozenset(s[:STEM] for s in self.stems)
        self.longest = max(map(len, self.stems), default=0)
        self.threat = median(self.stems.values()) if self.stems else 1.0  # a threat weighs as much as a usual insult

    def weight(self, word: str) -> float:
        """Largest weight of the word itself or of a stem that it starts with."""
        ends = range(STEM, min(len(word), self.longest) + 1)
        return max((self.stems.get(word[:k] + "*", 0.0) for k in ends), default=0.0) if word not in self.stems else self.stems[word]

    def clause_weight(self, words: list[str]) -> float:
        """Weight of the insults and threats of a clause, each scaled by the state it is read in."""
        return sum(self.clause_parts(words))

    def clause_parts(self, words: list[str]) -> tuple[float, float]:
        """Weight of a clause's learned words, and of threats with a target whose words were not learned."""
        state, total, moves = 0, 0.0, self.grammar.moves
        threats = waiting = 0.0
        for word in words:
            weight = self.weight(word) if word[:STEM] in self.opens else 0.0
            if weight:
                symbol = "threat" if word in THREATS else "insult"
                total += weight * self.grammar.scale[state]
            elif word in TARGETS:
                symbol = "target"
            elif word in NEGATIONS:
                symbol = "negation"
            elif word in REPORTS:
                symbol = "report"
            elif word in THREATS:
                symbol = "threat"
                waiting += self.threat * self.grammar.scale[state]
            else:
                continue
            state = moves.get((state, symbol), state)
            if waiting and self.grammar.aims[state] == 2:
                threats, waiting = threats + waiting, 0.0
        return total, threats

    def features(self, text: str | None) -> list[float]:
        """What the clauses of a whole text add up to."""
        text = (text or "").lower()
        words = WORD.findall(text)
        opens, weights, threats = self.opens, [], 0.0
        if any(w[:STEM] in opens for w in words) or not THREATS.isdisjoint(words):
            for clause in CLAUSE.findall(text):
                learned, threat = self.clause_parts(WORD.findall(clause))
                threats += threat
                if learned or threat:
                    weights.append(learned + threat)
        total = sum(weights)
        return [1.0, log1p(total), log1p(1000 * total / (len(words) + 20)), max(weights, default=0.0), float(len(weights) > 1), log1p(threats)]

    def score(self, text: str | None) -> float:
        z = sum(a * b for a, b in zip(self.factors, self.features(text)))
        return 1 / (1 + exp(-max(-50.0, min(50.0, z))))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Logistic regression by Newton's method with a small ridge."""
    factors = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -50, 50)))
        slope = x.T @ (y - p) - ridge * factors
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        factors = factors + np.linalg.solve(bend, slope)
    return factors.tolist()


def draw_labelled(
    docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """Texts and labels of about ``max_texts`` documents, drawn at random from all labelled ones.

    Ids are drawn before any text is read. There are never many more than
    ``max_texts`` of them, so they go to every task and no text is shuffled.
    Rows with a NULL id, text or label are left out.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    drawn = settle(rows.sample(min(1.0, max_texts / max(1, rows.count())), seed=11))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), "id").select("text", "toxic").dropna()


def train_toxicity(
    labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", least_texts: int = 5, least_weight: float = 1.5
) -> ToxicityModel:
    """Learn insult stems and their weights from texts labelled 1 (toxic) or 0.

    All rows are read whole; :func:`draw_labelled` bounds their number. The
    stems come from half of them, the logistic function from the other half, so
    that it sees stems as they do on new texts. A stem is kept if at least
    ``least_texts`` toxic texts hold it and it is more frequent in toxic texts by
    a factor of e to ``least_weight``, where a word counts up to four times a
    text, so that no single text makes a stem. Rows with a NULL text or label
    teach nothing; without both labels every text scores 0.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).dropna()
    drawn = settle(rows.withColumn("half", F.abs(F.xxhash64("text") % 2)))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    counts = (
        drawn.where("half = 0").select("toxic", F.xxhash64("text").alias("row"), F.explode(words).alias("word"))
        .groupBy("row", "toxic", "word").agg(F.least(F.count("*"), F.lit(4)).alias("n"))
        .groupBy("word").agg(
            F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"),
            F.sum("toxic").alias("texts"),
        )
    )
    sums = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not sums[0] or not sums[1]:
        return ToxicityModel({}, [-50.0, 0.0, 0.0, 0.0, 0.0, 0.0])
    prefixes = F.transform(F.sequence(F.lit(STEM), F.length("word")), lambda k: F.concat(F.substring("word", F.lit(1), k), F.lit("*")))
    stems = (
        counts.where(F.length("word") >= STEM)
        .select(F.explode(F.concat(F.array("word"), prefixes)).alias("stem"), "bad", "good", "texts")
        .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum("texts").alias("texts"))
        .withColumn("weight", F.log((F.col("bad") + 0.5) / sums[0]) - F.log((F.col("good") + 0.5) / sums[1]))
        .where((F.col("texts") >= least_texts) & (F.col("weight") >= least_weight))
    )
    model = ToxicityModel({r.stem: r.weight for r in stems.collect()})
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    seen = drawn.where("half = 1").select(features("text").alias("x"), "toxic").collect()
    if not seen:
        return ToxicityModel({}, [-50.0, 0.0, 0.0, 0.0, 0.0, 0.0])
    factors = _fit(np.array([r.x for r in seen]), np.array([r.toxic for r in seen], float))
    return ToxicityModel(model.stems, factors)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """Score of each whole text from 0 to 1, higher for texts more likely toxic.

    NULL and empty texts have no clause and get the score of any text without
    an insult or threat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return run(F.col(text_column))
