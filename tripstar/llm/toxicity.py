"""Toxicity of documents: a string-kernel support vector machine on their words.

The kernel of two words counts the subsequences of four letters that they
share, each discounted by the letters it skips, so an insult still resembles
itself with letters inserted, dropped or spread out. Landmark words (Nyström)
turn the kernel into a few hundred features, on which a linear machine is
trained. As its decision is linear in the subsequences, it folds into one
table of weights that scores each distinct word of a batch once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import word_hashes as wh

SUBSEQUENCE = 4  # letters compared at a time
SPAN = 6  # letters they may be spread over
DECAY = 0.6  # weight of each letter spanned
BUCKETS = 1 << 18
LANDMARKS = 320
# Labelled documents that training reads at most, of either label.
TRAINING_DOCS = 2_000
THRESHOLD = 0.7
# Words whose subsequences are held in memory at a time.
BLOCK_WORDS = 5_000

_STEPS = [(0, *rest) for rest in itertools.combinations(range(1, SPAN), SUBSEQUENCE - 1)]
_LETTER = np.zeros(256, bool)
_LETTER[list(range(97, 123)) + list(range(128, 256))] = True
_NOTHING = -3.0  # margin of a text without words


class Model(NamedTuple):
    """Weights of hashed subsequences, and the logistic curve over a text's two best margins."""

    weights: np.ndarray
    curve: np.ndarray


class Subsequences(NamedTuple):
    """Hashed subsequences of words: word, bucket and discounted weight of each."""

    word: np.ndarray
    bucket: np.ndarray
    weight: np.ndarray


def join_spelled(words: wh.Words) -> wh.Words:
    """Read letters that stand alone in a row (``i d i o t``) as one word."""
    single = (words.ends - words.starts) == 1
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1]
    inner = words.bounds[(words.bounds > 0) & (words.bounds < len(single))]
    follows[inner] = False
    if not follows.any():
        return words
    heads = np.flatnonzero(~follows)
    lasts = np.append(heads[1:], len(single)) - 1
    place = np.arange(len(single)) - np.repeat(heads, lasts - heads + 1)
    turned = wh.mix(words.hashes + place.astype(np.uint64)) * follows + words.hashes * ~follows
    return wh.Words(
        np.add.reduceat(turned, heads), np.searchsorted(heads, words.bounds), words.starts[heads], words.ends[lasts], words.data
    )


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Subsequences:
    """The subsequences of each word's letters, a mark at either end counted as a letter."""
    length = ends - starts
    first = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(starts)), length)
    letters = data[np.arange(length.sum()) + np.repeat(starts - first, length)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    keep = _LETTER[letters]
    owner, letters = owner[keep], letters[keep]
    count = np.bincount(owner, minlength=len(starts)) + 2
    first = np.cumsum(count) - count
    marked = np.zeros(count.sum() + SPAN, np.uint64)
    holder = np.full(len(marked), -1)
    holder[: len(marked) - SPAN] = np.repeat(np.arange(len(starts)), count)
    marked[np.arange(len(letters)) + 2 * owner + 1] = letters
    marked += np.uint64(1)
    size, found = len(marked) - SPAN, []
    for steps in _STEPS:
        own = np.flatnonzero(holder[:size] == holder[steps[-1] : size + steps[-1]])
        code = np.zeros(len(own), np.uint64)
        for step in steps:
            code = code * np.uint64(257) + marked[own + step]
        code *= np.uint64(0x9E3779B97F4A7C15)
        found.append((holder[own], (code >> np.uint64(46)).astype(np.int32), np.full(len(own), DECAY ** steps[-1], np.float32)))
    word, bucket, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(word, weight**2, len(starts))) + 1e-9
    return Subsequences(word, bucket, (weight / norm[word]).astype(np.float32))


def margins(weights: np.ndarray, found: Subsequences, count: int) -> np.ndarray:
    """The decision values of ``count`` words with these subsequences."""
    return np.bincount(found.word, found.weight * weights[found.bucket], count) + weights[-1]


def blocks(words: wh.Words, chosen: np.ndarray) -> Iterator[tuple[slice, Subsequences]]:
    """The subsequences of chosen words, block by block, with the block's place among them."""
    for at in range(0, len(chosen), BLOCK_WORDS):
        few = chosen[at : at + BLOCK_WORDS]
        yield slice(at, at + len(few)), subsequences(words.data, words.starts[few], words.ends[few])


def word_margins(weights: np.ndarray, words: wh.Words, chosen: np.ndarray) -> np.ndarray:
    """The machine's decision value of each chosen word."""
    values = np.empty(len(chosen))
    for place, found in blocks(words, chosen):
        values[place] = margins(weights, found, place.stop - place.start)
    return values


def two_best(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The two highest word margins of each text; ``_NOTHING`` where it has fewer words."""
    best = np.full((len(bounds) - 1, 2), _NOTHING)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        starts = bounds[:-1][full]
        top = np.maximum.reduceat(values, starts)
        owner = np.repeat(np.arange(len(full)), np.diff(bounds)[full])
        at = np.flatnonzero(values == top[owner])
        rest = values.copy()
        rest[at[np.unique(owner[at], return_index=True)[1]]] = _NOTHING
        best[full] = np.stack([top, np.maximum.reduceat(rest, starts)], 1)
    return np.maximum(best, _NOTHING)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic."""
    words = join_spelled(wh.hash_words(texts, lower=True))
    _, firsts, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    values = word_margins(model.weights, words, firsts)
    return _probability(model.curve, two_best(values[inverse], words.bounds))


def _probability(curve: np.ndarray, best: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(best @ curve[:2] + curve[2], -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, ridge: float, loss: str, weight: np.ndarray) -> np.ndarray:
    """Minimise a squared hinge (y is -1 or 1) or logistic loss with a ridge; the last column is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    for _ in range(25):
        value = x @ beta
        if loss == "hinge":
            slack = np.maximum(0, 1 - y * value)
            slope, bend = -2 * y * slack * weight, 2.0 * (slack > 0) * weight
        else:
            p = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            slope, bend = (p - (y > 0)) * weight, p * (1 - p) * weight
        step = np.linalg.solve((x * bend[:, None]).T @ x + np.diag(keep), x.T @ slope + keep * beta)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train(texts: list[str | None], toxic: np.ndarray) -> Model:
    """Fit the machine on labelled texts.

    A toxic text need not insult in every word, so the words that speak for
    its label are found in turns: the machine is trained, then picks each
    toxic text's two most toxic words, and is trained again with those.
    Every second text is held back to fit the probability curve.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model(np.zeros(BUCKETS + 1, np.float32), np.array([0, 0, np.log(share / (1 - share))]))
    turn = np.zeros(len(toxic), bool)
    for label in (False, True):
        turn[np.flatnonzero(toxic == label)[1::2]] = True
    column = pa.array(texts, pa.string())
    words = join_spelled(wh.hash_words(column.filter(pa.array(~turn)), lower=True))
    labels = toxic[~turn]
    _, firsts, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    owner = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
    pairs = np.stack(np.divmod(np.unique(inverse * len(labels) + owner), len(labels)))
    in_toxic = np.bincount(pairs[0], labels[pairs[1]], len(firsts))
    in_clean = np.bincount(pairs[0], ~labels[pairs[1]], len(firsts))

    # First guess: subsequences that speak for the label, by their odds.
    odds = np.zeros(BUCKETS + 1, np.float32)
    up, down = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for place, found in blocks(words, firsts):
        up += np.bincount(found.bucket, in_toxic[place][found.word], BUCKETS)
        down += np.bincount(found.bucket, in_clean[place][found.word], BUCKETS)
    odds[:-1] = np.log((up / max(1, labels.sum()) + 0.002) / (down / max(1, (~labels).sum()) + 0.002))
    weights = odds
    rng = np.random.default_rng(0)
    clean = np.flatnonzero(in_clean > 0)
    for _ in range(5):
        values = word_margins(weights, words, firsts)
        values[in_clean > 0] -= 1e6
        proof = _witnesses(values, pairs, labels)
        proof, seen = np.unique(proof, return_counts=True)
        values[in_clean > 0] += 1e6
        hard = clean[np.argsort(-values[clean])[:6000]]
        against = np.unique(np.concatenate([hard, rng.choice(clean, min(len(clean), 10_000), replace=False)]))
        marks = np.concatenate([proof[np.argsort(-seen)[: LANDMARKS // 2]], rng.choice(against, min(len(against), LANDMARKS // 2), replace=False)])
        chosen = np.concatenate([proof, against])
        label = np.concatenate([np.ones(len(proof)), -np.ones(len(against))])
        worth = np.concatenate([np.minimum(seen, 20) * len(against) / max(1, np.minimum(seen, 20).sum()), np.ones(len(against))])
        used = np.unique(np.concatenate([marks, chosen]))
        found = subsequences(words.data, words.starts[firsts[used]], words.ends[firsts[used]])
        weights = _machine(found, len(used), np.searchsorted(used, marks), np.searchsorted(used, chosen), label, worth)
    model = Model(weights, np.zeros(3))
    held = join_spelled(wh.hash_words(column.filter(pa.array(turn)), lower=True))
    _, firsts, inverse = np.unique(held.hashes, return_index=True, return_inverse=True)
    values = word_margins(weights, held, firsts)
    best = two_best(values[inverse], held.bounds)
    return model._replace(curve=_newton(best, np.where(toxic[turn], 1.0, -1.0), 0.05, "logistic", np.ones(len(best))))


def _witnesses(values: np.ndarray, pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The two highest-valued words of every toxic text, if no clean text has them."""
    word, text = pairs[:, labels[pairs[1]]]
    order = np.lexsort((-values[word], text))
    word, text = word[order], text[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return word[(place < 2) & (values[word] > -1e5)]


def _machine(found: Subsequences, count: int, marks: np.ndarray, chosen: np.ndarray, label: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Train on the landmark features of chosen words; returns weights of subsequences."""
    place = np.full(count, -1)
    place[marks] = np.arange(len(marks))
    own = place[found.word] >= 0
    buckets, column = np.unique(found.bucket[own], return_inverse=True)
    landmark = np.zeros((len(buckets), len(marks)), np.float32)
    np.add.at(landmark, (column, place[found.word[own]]), found.weight[own])
    values, vectors = np.linalg.eigh(landmark.T.astype(float) @ landmark)
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])  # K^(-1/2)

    place[:] = -1
    place[chosen] = np.arange(len(chosen))
    at = np.searchsorted(buckets, found.bucket)
    known = (place[found.word] >= 0) & (buckets[np.minimum(at, len(buckets) - 1)] == found.bucket)
    row, col, weight = place[found.word[known]], at[known], found.weight[known]
    order = np.argsort(row, kind="stable")
    row, col, weight = row[order], col[order], weight[order]
    kernel = np.zeros((len(chosen), len(marks)))
    for low in range(0, len(chosen), 500):
        a, b = np.searchsorted(row, [low, low + 500])
        if b > a:
            heads = np.unique(row[a:b], return_index=True)
            kernel[heads[0]] = np.add.reduceat(landmark[col[a:b]] * weight[a:b, None], heads[1])
    beta = _newton(kernel @ root, label, 1.0, "hinge", worth)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[buckets] = landmark @ (root @ beta[:-1])
    weights[-1] = beta[-1]
    return weights


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learnt from: a third, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> DataFrame:
    """At most ``most`` labelled documents of either label, drawn by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)
    ]
    return docs.select("doc_id", "text").join(drawn[0].union(drawn[1]), "doc_id").orderBy("doc_id")


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Train on the labelled documents that are not held out, in one task; only the model comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches, schema)
        model = train(sample.column("text").to_pylist(), np.array(sample.column("toxic").to_pylist(), int))
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in model], names=["weights", "curve"])

    schema = pa.schema([("text", pa.string()), ("toxic", pa.int64())])
    sample = training_texts(docs, labels, training_docs).select("doc_id", F.col("text").cast("string"), F.col("toxic").cast("long"))
    found = sample.repartition(1).sortWithinPartitions("doc_id").select("text", "toxic").mapInArrow(run, "weights binary, curve binary").collect()
    if not found:  # no labels at all
        return train([], np.array([]))
    return Model(np.frombuffer(found[0].weights, np.float32), np.frombuffer(found[0].curve, np.float64))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents without those whose score reaches the threshold."""
    model = fit(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.small_batches(batches, "text", 4 << 20):
            yield batch.filter(pa.array(score_texts(batch.column("text"), model) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Score every whole text: doc_id, held_out, score and predicted.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0, 1 or null);
    other columns are ignored. Null and empty texts get the score of a text
    without words. Without labels of both kinds, every score is the share of
    toxic labels.
    """
    model = fit(docs, labels, training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wh.small_batches(batches, "text", 4 << 20):
            scores = pa.array(score_texts(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from the ``labels`` table."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
