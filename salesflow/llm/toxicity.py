"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every token of a text as toxic or not, from the token itself, its
first letters and the tag before it. Labels exist for documents only, so the tokens
to learn from are labelled first: in a toxic document, a token is toxic if its word
or beginning is found in toxic documents and hardly in others. Forward-backward
marginals then give each token's probability in its whole text; they add up to the
document's score, and runs of likely tokens are the offending spans.

With two tags the forward and backward messages are one number each, their log-odds,
and the texts of a batch advance together, token by token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from salesflow.llm.text import read_documents
from salesflow.sources.tables import read_table

# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 3000
# Tokens of a training sequence; texts are cut for training only, never for scoring.
TRAINING_LENGTH = 50
PREFIXES = (4, 6)
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("probability", DoubleType())])


def tokens(text: str) -> list[str]:
    """Lower-case words without signs at their ends."""
    return [w.strip(EDGES) for w in text.lower().split()]


def features(token: str) -> list[str]:
    return [token, *[f"{token[:n]}+" for n in PREFIXES if len(token) > n]]


def marginals(emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, enter: float, stay: float):
    """Log-odds of tag 1 for every token, and the backward messages.

    Sequence k has ``lengths[k]`` tokens from ``starts[k]`` on. ``enter`` and ``stay``
    weigh tag 1 after tag 0 and after tag 1.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    longest = int(lengths[0]) if len(lengths) else 0
    # active[t]: how many sequences have more than t tokens.
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in range(longest):
        at = starts[:active[t]] + t
        if t == 0:
            forward[at] += enter
        else:
            r = forward[at - 1]
            forward[at] += np.logaddexp(enter, r + stay) - np.logaddexp(0, r)
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        ahead = emissions[at] + backward[at]
        backward[at - 1] = np.logaddexp(0, stay + ahead) - np.logaddexp(0, enter + ahead)
    return forward + backward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ToxicTagger:
    """Weights of a fitted field: of features, of a constant, and of tag changes."""

    def __init__(self, weights: dict[str, float], constant: float, enter: float, stay: float, remembered: int = 400_000):
        self.weights, self.constant, self.enter, self.stay = weights, constant, enter, stay
        self.remembered, self.memory = remembered, {}

    def emission(self, token: str) -> float:
        value = self.constant + sum(self.weights.get(f, 0.0) for f in features(token))
        if len(self.memory) >= self.remembered:
            self.memory.clear()
        self.memory[token] = value
        return value

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The probability of each token of each text to be toxic."""
        scores, lengths = [], []
        for text in texts:
            found = tokens(text)
            known = self.memory.get
            scores.append(np.array([e if (e := known(t)) is not None else self.emission(t) for t in found], float))
            lengths.append(len(found))
        ends = np.cumsum(lengths, dtype=np.int64) if lengths else np.zeros(0, np.int64)
        flat = np.concatenate(scores) if scores else np.zeros(0)
        odds, _ = marginals(flat, ends - np.array(lengths, np.int64), np.array(lengths, np.int64), self.enter, self.stay)
        return np.split(_sigmoid(odds), ends[:-1]) if lengths else []


def label_tokens(documents: list[list[str]], toxic: list[bool]) -> list[np.ndarray]:
    """Marks the tokens of toxic documents whose word or beginning gives them away."""
    seen = (Counter(), Counter())
    for found, label in zip(documents, toxic):
        seen[label].update({f for t in set(found) for f in features(t)})
    least = max(3, sum(toxic) // 100)
    telling = {f for f, n in seen[True].items() if n >= least and n >= 9 * seen[False][f]}
    return [np.array([label and any(f in telling for f in features(t)) for t in found], float)
            for found, label in zip(documents, toxic)]


def fit_tagger(texts: list[str], toxic: list[bool], steps: int = 50, rate: float = 0.3, penalty: float = 1e-5) -> ToxicTagger:
    """Fits the field by gradient ascent on the likelihood of the token labels.

    All documents have a say in which words are telling. The field itself is fitted on
    the toxic ones and as many others, since toxic documents have clean tokens too.
    Without toxic documents every token gets a low probability.
    """
    documents = [tokens(t) for t in texts]
    labels = label_tokens(documents, toxic)
    clean = [i for i, label in enumerate(toxic) if not label]
    used = sorted({i for i, label in enumerate(toxic) if label} | set(clean[:max(100, len(toxic) - len(clean))]))
    documents, labels = [documents[i] for i in used], [labels[i] for i in used]
    words = [t for found in documents for t in found]
    if not words:
        return ToxicTagger({}, -8.0, 0.0, 0.0)
    gold = np.concatenate(labels)
    names: dict[str, int] = {}
    by_word = {w: [names.setdefault(f, len(names)) for f in features(w)] for w in set(words)}
    width = len(PREFIXES) + 1
    ids = np.full((len(words), width), len(names))
    for i, w in enumerate(words):
        ids[i, :len(by_word[w])] = by_word[w]
    lengths, starts, at = [], [], 0
    for found in documents:
        for k in range(0, len(found), TRAINING_LENGTH):
            starts.append(at + k)
            lengths.append(min(TRAINING_LENGTH, len(found) - k))
        at += len(found)
    starts, lengths = np.array(starts), np.array(lengths)
    first = np.zeros(len(words), bool)
    first[starts] = True
    before = np.where(first, 0.0, np.roll(gold, 1))

    theta = np.zeros(len(names) + 4)  # features, none, constant, enter, stay
    theta[-3] = -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        theta[len(names)] = 0
        emissions = theta[ids].sum(1) + theta[-3]
        odds, backward = marginals(emissions, starts, lengths, theta[-2], theta[-1])
        p = _sigmoid(odds)
        ahead = emissions + backward
        p_before = np.where(first, 0.0, np.roll(p, 1))
        after_0 = (1 - p_before) * _sigmoid(theta[-2] + ahead)
        after_1 = p_before * _sigmoid(theta[-1] + ahead)
        gap = gold - p
        slope = np.zeros_like(theta)
        for k in range(width):
            slope[:len(names) + 1] += np.bincount(ids[:, k], gap, len(names) + 1)
        slope[-3:] = gap.sum(), (gold * (1 - before)).sum() - after_0.sum(), (gold * before).sum() - after_1.sum()
        slope = slope / len(words) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    kept = {f: float(theta[i]) for f, i in names.items() if abs(theta[i]) > 1e-3}
    return ToxicTagger(kept, *map(float, theta[-3:]))


def spans(text: str, p: np.ndarray, least: float = 0.5) -> list[dict]:
    """Runs of tokens of at least that probability, as character offsets into the text."""
    if not len(p) or p.max() < least:
        return []
    found: list[dict] = []
    last = -2
    for i, m in enumerate(re.finditer(r"\S+", text)):
        if p[i] >= least:
            if i == last + 1:
                found[-1] |= {"end": m.end(), "probability": max(found[-1]["probability"], float(p[i]))}
            else:
                found.append({"start": m.start(), "end": m.end(), "probability": float(p[i])})
            last = i
    return found


def document_score(p: np.ndarray) -> float:
    """From 0 to 1: how likely a text has toxic tokens, counting those that stand out."""
    if not len(p):
        return 0.0
    return float(1 - np.exp(-(0.5 * p[p >= 0.1].sum() + 0.1 * p.max())))


def score_toxicity(df: DataFrame, tagger: ToxicTagger, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with ``toxicity`` and ``toxic_spans``.

    Whole texts are scored. A null text, or one without words, scores 0 and has no
    spans. Columns of ``df`` with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tagger)
    rest = [c for c in (df.columns if keep is None else keep) if c not in ("toxicity", "toxic_spans")]
    rows = df.select(*[F.col(f"`{c}`") for c in rest], F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("toxicity", DoubleType()), StructField("toxic_spans", ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(rest)).to_pylist()
            tagged = shared.value.tag(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([document_score(p) for p in tagged], pa.float64()),
                 pa.array([spans(t, p) for t, p in zip(texts, tagged)], kind)], names=[*rest, "toxicity", "toxic_spans"])

    return rows.mapInArrow(score, schema)


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> ToxicTagger:
    """A tagger fitted on at most ``most`` labelled documents, picked by a hash of their ids.

    Rows without a label or an id are left out.
    """
    picked = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = sorted(texts.join(F.broadcast(picked), "id").collect())
    return fit_tagger([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a tagger that never sees a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, learn_from_labels(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), F.col("toxic_spans").alias("spans"))
