"""Toxicity scores from weak supervision.

Many voters, lexicon words and word beginnings, each say "toxic" for the texts they occur in.
A generative label model estimates from all documents how accurate each voter is and which
voters merely repeat each other. Its posterior labels train a linear classifier, which scores
whole texts. The classifier also knows the words that mark toxic texts without any voter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitemart.llm.line_dedup import _LOWER
from kitemart.llm.tables import id_and_text, stored
from kitemart.llm.textblocks import TextBlock, prefix_hash, span_hash, text_blocks
from kitemart.llm.workers import lean_task

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
BEGINNINGS = (4, 6)


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their first bytes, with the index of their document."""
    data = np.append(_LOWER[block.data], np.uint8(0))
    letter = _LETTER[data]
    letter[-1] = False
    before = np.concatenate(([False], letter[:-1]))
    before[block.offsets[:-1]] = False
    starts = np.flatnonzero(letter & ~before)
    after = np.append(letter[1:], False)
    after[block.offsets[1:] - 1] = False
    ends = np.flatnonzero(letter & ~after) + 1
    docs = np.searchsorted(block.offsets, starts, "right") - 1
    prefix = prefix_hash(data)
    out, owners = [span_hash(prefix, starts, ends)], [docs]
    for size in BEGINNINGS:
        long = ends - starts > size
        out.append(span_hash(prefix, starts[long], starts[long] + size) + np.uint64(size))
        owners.append(docs[long])
    return np.concatenate(owners), np.concatenate(out)


@dataclass(frozen=True)
class LabelModel:
    """How often each voter votes in toxic and in clean texts, and how much it counts."""

    prior: float
    when_toxic: np.ndarray
    when_clean: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of "toxic" for rows of 0/1 votes. A voter that is silent abstains."""
        yes = np.log(self.when_toxic / self.when_clean) * self.share
        return _sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ yes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_label_model(n: int, together: np.ndarray, prior: float, least_clean: np.ndarray) -> LabelModel:
    """Fit from counts: ``together[i, j]`` documents have votes of both i and j.

    Votes that are independent given the true label have covariances of rank one. Voters for
    different languages never meet, so only pairs that do are fitted. Pairs that exceed rank one are
    correlated beyond the label; they are left out, and correlated voters share one weight.
    ``least_clean`` bounds from below how often each voter errs on clean texts.
    """
    mean = np.diag(together) / n
    covariance = together / n - np.outer(mean, mean)
    apart = ~np.eye(len(mean), dtype=bool)
    use = apart & (covariance > 0)
    strength = np.sqrt(np.maximum(np.where(use, covariance, 0).max(1), 1e-12))
    for _ in range(4):
        for _ in range(50):
            weight = use * strength[None, :]
            strength = 0.5 * strength + 0.5 * np.maximum((weight * covariance).sum(1) / np.maximum((weight * strength[None, :]).sum(1), 1e-12), 1e-9)
        excess = covariance - np.outer(strength, strength)
        scale = np.sqrt(np.outer(mean * (1 - mean), mean * (1 - mean)))
        alike = apart & (excess > 0.5 * np.maximum(scale, 1e-12))
        use = apart & (covariance > 0) & ~alike
    gap = np.clip(strength / np.sqrt(prior * (1 - prior)), 1e-4, 0.95)
    clean = np.clip(mean - prior * gap, np.maximum(0.02 * mean + 1e-7, np.minimum(least_clean, mean)), 0.9)
    toxic = np.clip((mean - (1 - prior) * clean) / prior, clean * 1.01, 0.98)
    return LabelModel(prior, toxic, clean, 1 / (1 + alike.sum(1)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on presence features, by gradient steps with momentum from the weights ``start``."""
    width = len(start)
    weights, bias = start, float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    step, speed, bias_speed = 4.0, np.zeros(width), 0.0
    for _ in range(300):
        error = _sigmoid(np.bincount(rows, weights[columns], len(target)) + bias) - target
        slope = np.bincount(columns, error[rows], width) / len(target) + 1e-4 * weights
        speed, bias_speed = 0.9 * speed - step * slope, 0.9 * bias_speed - 0.5 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def _telling_words(sample: DataFrame) -> list[Row]:
    """Words (word, bad, all) that toxic texts of the sample hold more often than chance explains for any of its words."""
    counts = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    if not counts["bad"] or counts["bad"] == counts["n"]:
        return []
    rate = counts["bad"] / counts["n"]
    words = stored(sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
                   .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where("all > 2"), "silent-words")
    share = F.col("bad") / F.col("all")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0)
    surprise = F.col("all") * (share * F.log(share / rate) + clean)
    # Every word found explains some of the sample's toxic texts, so their number is bounded by the sample.
    return words.where((F.col("bad") > 2) & (share > max(0.5, rate)) & (surprise > math.log(words.count() + 1))).collect()


def score_toxicity(docs: DataFrame, labels: DataFrame, max_voters: int = 256, max_labelled: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text", add_as: str | None = None) -> DataFrame:
    """Score every whole text: (id, score) with a score from 0 to 1.

    With ``add_as``, the rows of ``docs`` are returned whole instead, with the score in a new column of that name.

    ``labels`` (doc_id, toxic) are the rows to learn from. At most ``max_labelled`` of them,
    chosen by a hash of the id, pick the voters and train the classifier; voter statistics come from all
    documents. Toxic texts without a voter teach the classifier every further word that they hold
    more often than chance explains. With fewer than three voters there is nothing to compare, and the classifier learns
    from the labels themselves. Only words of the text count. Null or empty texts get the score of a text without telling words.
    Without labels of both kinds, or without a telling word, every score is the share of toxic labels, or 0.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    known = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_labelled))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            doc, hashes = word_features(block)
            order = np.lexsort((hashes, doc))
            doc, hashes = doc[order], hashes[order]
            new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])))[:len(doc)]
            edges = np.searchsorted(doc[new], np.arange(len(block.ids) + 1)).astype(np.int32)
            yield pa.record_batch([pa.array(block.ids, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes[new].view(np.int64)))], ["id", "words"])

    # The labelled ids are at most max_labelled rows.
    sample = stored(texts.join(F.broadcast(known), "id").select("id", "text").mapInArrow(
        features, "id long, words array<long>").join(F.broadcast(known), "id"), "labelled-words")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    prior = n_toxic / max(1, n_toxic + n_clean)
    same = docs.withColumn(add_as, F.lit(float(prior))) if add_as else texts.select("id", F.lit(float(prior)).alias("score"))
    if not n_toxic or not n_clean:
        return same
    lift = F.log((F.col("bad") + 0.1) / n_toxic) - F.log((F.col("all") - F.col("bad") + 0.5) / n_clean)
    chosen = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).where(F.col("bad") >= max(5, n_toxic // 100))
              .withColumn("lift", lift).where("lift > 2.5").orderBy(F.desc(F.col("lift") * F.sqrt("bad")), "word").limit(max_voters).collect())
    chosen = sorted(chosen, key=lambda r: r["word"] % (1 << 64))
    voters = np.array([r["word"] for r in chosen], np.int64).view(np.uint64)
    least_clean = np.array([(r["all"] - r["bad"] + 0.5) / n_clean for r in chosen])

    def votes(block: TextBlock, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which texts hold which of the sorted hashes ``known``."""
        doc, hashes = word_features(block)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        pairs = np.unique(doc[hit] * len(known) + at[hit])
        return pairs // len(known), pairs % len(known)

    def agreements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, together = 0, np.zeros((len(voters), len(voters)), np.int64)
        for block in text_blocks(batches):
            doc, voter = votes(block, voters)
            table = np.zeros((len(block.ids), len(voters)), np.float32)
            table[doc, voter] = 1
            together += np.rint(table.T @ table).astype(np.int64)
            total += len(block.ids)
        i, j = np.nonzero(together)
        yield pa.record_batch([pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(together[i, j], total))],
                              ["i", "j", "n"])

    model = None
    if len(voters) >= 3:
        together = np.zeros((len(voters), len(voters)))
        total = 0
        # At most max_voters squared rows.
        for r in texts.mapInArrow(agreements, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
            if r["i"] < 0:
                total = r["n"]
            else:
                together[r["i"], r["j"]] = r["n"]
        model = fit_label_model(total, together, prior, least_clean)

    silent = sample.where(~F.arrays_overlap("words", F.lit(voters.view(np.int64))))
    further = _telling_words(silent)
    terms = np.concatenate((voters, np.array([r["word"] for r in further], np.int64).view(np.uint64)))
    start = np.concatenate((np.zeros(len(voters)), [np.log((r["bad"] + 0.5) / (r["all"] - r["bad"] + 0.5) * (1 - prior) / prior) for r in further]))
    if not len(terms):
        return same
    order = np.argsort(terms)
    terms, start, is_voter = terms[order], start[order], order < len(voters)

    wanted = {int(w): i for i, w in enumerate(terms.view(np.int64))}
    telling = sample.select("toxic", F.array_intersect("words", F.lit(terms.view(np.int64))).alias("words")).collect()
    rows = np.repeat(np.arange(len(telling)), [len(r["words"]) for r in telling])
    columns = np.array([wanted[w] for r in telling for w in r["words"]], np.int64)
    cast = np.zeros((len(telling), len(voters)))
    spoken = is_voter[columns]
    cast[rows[spoken], order[columns[spoken]]] = 1
    # Where no voter speaks, the label model knows nothing, and a toxic label stands.
    toxic = np.array([r["toxic"] == 1 for r in telling])
    target = np.where((cast.sum(1) == 0) & toxic, 1, model.posterior(cast)) if model else toxic.astype(float)
    weights, bias = fit_linear(rows, columns, target, start)

    rows, text_at, kept = (docs, docs.columns.index(text_col), len(docs.columns)) if add_as else (texts, 1, 1)
    name = add_as or "score"

    @lean_task
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.record_batch([pa.array(np.arange(batch.num_rows)), batch.column(text_at)], ["row", "text"])
            scores = [np.zeros(0)]
            for block in text_blocks([numbered]):
                doc, term = votes(block, terms)
                scores.append(_sigmoid(np.bincount(doc, weights[term], len(block.ids)) + bias))
            yield pa.record_batch([*batch.columns[:kept], pa.array(np.concatenate(scores))], [*batch.schema.names[:kept], name])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields[:kept], T.StructField(name, T.DoubleType())]))
