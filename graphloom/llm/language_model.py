"""A small recurrent language model, and whole documents' probabilities under it.

Words fall into classes. A gated recurrent unit reads the classes of the words
so far and predicts the next word's class; within a class the output softmax has
one bias per word, its share in the corpus. Words are counted over all training
documents. Frequent ones are known to every task. Rare ones share a class, and
their counts are joined to the documents that hold them, so the vocabulary may
grow with the corpus.

Every training document is cut into consecutive windows for truncated
backpropagation, so each of its words is learned from once. Tasks train on
their own windows, and their weights are averaged after each round. Scoring runs through each document once, from first word to last, with
the state carried on.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import reliable

#: The end of a text, counted as a word; white space keeps it apart from real ones.
END = b" "


@dataclass(frozen=True)
class Settings:
    """``frequent`` words have ids of their own. Classes are ``topics`` times
    ``bands`` of frequency; then come one for rare words and one for the end. Texts are
    learned from in windows of ``window`` words, which are dealt out over the ``rounds``."""

    frequent: int = 40_000
    topics: int = 12
    bands: int = 4
    hidden: int = 16
    window: int = 64
    rounds: int = 3
    batch: int = 64
    rate: float = 0.01

    @property
    def classes(self) -> int:
        return self.topics * self.bands + 2


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class Recurrence:
    """The gated unit and its class softmax. ``weights`` is one flat vector."""

    def __init__(self, classes: int, hidden: int, weights: np.ndarray):
        self.classes, self.hidden, self.weights = classes, hidden, weights
        self.read, self.carry, self.write, self.bias = self.views(weights)

    def views(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        c, h = self.classes, self.hidden
        ends = np.cumsum([c * 3 * h, h * 3 * h, h * c])
        a, b, d, e = np.split(flat, ends)
        return a.reshape(c, 3 * h), b.reshape(h, 3 * h), d.reshape(h, c), e

    @staticmethod
    def start(classes: int, hidden: int, shares: np.ndarray) -> np.ndarray:
        """Random weights whose first guess is each class's share in the corpus."""
        rng = np.random.default_rng(11)
        inner = rng.normal(0, 0.3, (classes + hidden) * 3 * hidden)
        return np.concatenate([inner, np.zeros(hidden * classes), np.log(shares)]).astype(np.float32)

    def step(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        h = self.hidden
        seen, carried = self.read[before], state @ self.carry
        gates = 1 / (1 + np.exp(-(seen[:, : 2 * h] + carried[:, : 2 * h])))
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(seen[:, 2 * h :] + reset * carried[:, 2 * h :])
        return new + keep * (state - new), (before, state, keep, reset, new, carried[:, 2 * h :])

    def log_shares(self, state: np.ndarray) -> np.ndarray:
        logits = state @ self.write + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradient(self, windows: np.ndarray) -> tuple[float, np.ndarray]:
        """Loss per word and its gradient over windows of classes; -1 fills short ones."""
        n, h, steps = len(windows), self.hidden, windows.shape[1] - 1
        before, after = np.maximum(windows[:, :-1], 0).T, windows[:, 1:].T.ravel()
        places = np.flatnonzero(after >= 0)
        total = max(1, len(places))
        slopes = np.zeros_like(self.weights)
        read, carry, write, bias = self.views(slopes)
        states = np.zeros((steps + 1, n, h), self.weights.dtype)
        tape = []
        for t in range(steps):
            states[t + 1], kept = self.step(before[t], states[t])
            tape.append(kept[2:])
        # Only the state passes from step to step; the softmax takes all steps at once.
        flat = states[1:].reshape(-1, h)
        logs = self.log_shares(flat[places])
        chosen = np.arange(len(places)), after[places]
        loss = -float(logs[chosen].sum())
        wrong = np.exp(logs)
        wrong[chosen] -= 1
        wrong /= total
        write += flat[places].T @ wrong
        bias += wrong.sum(0)
        pulls = np.zeros_like(flat)
        pulls[places] = wrong @ self.write.T
        pulls = pulls.reshape(steps, n, h)
        keep, reset, new, carried = (np.stack(x) for x in zip(*tape, strict=True))
        to_new = (1 - keep) * (1 - new**2)
        to_gates = np.concatenate([(states[:-1] - new) * keep * (1 - keep), to_new * carried * reset * (1 - reset), to_new * reset], 2)
        back, backs = np.zeros_like(states[0]), np.empty_like(pulls)
        for t in range(steps - 1, -1, -1):
            back = backs[t] = back + pulls[t]
            back = back * keep[t] + (np.tile(back, 3) * to_gates[t]) @ self.carry.T
        pushed = np.tile(backs, 3) * to_gates
        seen = np.concatenate([pushed[:, :, : 2 * h], backs * to_new], 2)
        read += np.eye(self.classes, dtype=seen.dtype)[before.ravel()].T @ seen.reshape(-1, 3 * h)
        carry += states[:-1].reshape(-1, h).T @ pushed.reshape(-1, 3 * h)
        return loss / total, slopes


def train(net: Recurrence, batches: Iterator[np.ndarray], rate: float) -> int:
    """Adam steps over the batches, in place; returns how many windows there were."""
    mean, square, seen = np.zeros_like(net.weights), np.zeros_like(net.weights), 0
    for step, windows in enumerate(batches, 1):
        _, slope = net.gradient(windows)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        net.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        seen += len(windows)
    return seen


@dataclass
class Model:
    """What scoring needs. ``counts`` (word, n) stays distributed."""

    settings: Settings
    counts: DataFrame
    tokens: int
    distinct: int
    frequent: dict[bytes, int]  # word to id
    frequent_counts: np.ndarray
    classes: np.ndarray  # by id; the last id stands for rare words
    weights: np.ndarray

    def net(self) -> Recurrence:
        return Recurrence(self.settings.classes, self.settings.hidden, self.weights)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text.as_py()))
            counts[END] += 1
            if len(counts) > 400_000:
                yield flushed(counts)
                counts.clear()
    yield flushed(counts)


def share_out(texts: list[np.ndarray], logs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each word is used by each topic in ``texts``, lists of distinct word ids.

    ``logs`` has each topic's log-shares of words, ``sizes`` how many texts it
    has. The last column of the result counts the texts.
    """
    topics, words = logs.shape
    use = np.zeros((topics, words + 1))
    texts = [t for t in texts if len(t)]
    if not texts:
        return use
    lengths = np.array([len(t) for t in texts])
    ids, starts = np.concatenate(texts), np.cumsum([0, *lengths[:-1]])
    fit = np.stack([np.add.reduceat(row[ids], starts) for row in logs]) + np.log(sizes / sizes.sum() + 1e-9)[:, None]
    fit = np.exp((fit - fit.max(0)) / np.sqrt(lengths))
    fit /= fit.sum(0)
    for k in range(topics):
        use[k, :words] = np.bincount(ids, np.repeat(fit[k], lengths), words)
    use[:, words] = fit.sum(1)
    return use


def _topics(coded: DataFrame, words: int, topics: int, rounds: int = 20) -> np.ndarray:
    """Topic of each word id, by expectation maximization for a mixture of unigrams.

    ``coded`` has the distinct word ids of each text. Tasks share out their
    texts among the topics; only the table of words by topics comes back. The
    first table is random, so that topics part equally fast in any number of texts.
    """
    names = [f"t{k}" for k in range(topics)]
    use = np.random.default_rng(5).exponential(size=(topics, words + 1)) + 0.01
    use[:, words] = 1
    for _ in range(rounds):
        logs = np.log(use[:, :words] / use[:, :words].sum(1, keepdims=True)).astype(np.float32)
        sizes = use[:, words]

        def count(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs, sizes: np.ndarray = sizes) -> Iterator[pa.RecordBatch]:
            found, held, size = np.zeros((topics, words + 1)), [], 0
            for batch in batches:
                for text in batch["ids"].to_pylist():
                    held.append(np.frombuffer(text, "<i4"))
                    size += len(held[-1])
                    if size > 1_000_000:
                        found += share_out(held, logs, sizes)
                        held, size = [], 0
            found += share_out(held, logs, sizes)
            used = np.flatnonzero(found.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(row[used].astype(np.float32)) for row in found)], ["word", *names])

        counted = coded.mapInArrow(count, ", ".join(["word int", *(f"{n} float" for n in names)]))
        table = counted.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        use = np.full((topics, words + 1), 0.01)
        use[:, table["word"].to_numpy()] += np.stack([table[n].to_numpy() for n in names])
    return (use[:, :words] / use[:, :words].sum(1, keepdims=True)).argmax(0)


def _most_frequent(counts: DataFrame, most: int) -> list:
    """Up to ``most`` rows (word, n), most frequent first.

    A histogram over steps of frequency says where to cut, so that only
    these rows reach the driver. Words of one step are in or out together.
    """
    stepped = counts.withColumn("step", F.floor(F.log2("n") * 16))
    first, held = None, 0
    for row in stepped.groupBy("step").count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > most:
            break
        first = row["step"]
    found = [] if first is None else stepped.where(F.col("step") >= first).select("word", "n").collect()
    return sorted(found, key=lambda r: (-r["n"], bytes(r["word"])))


def _ids(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    rare = len(frequent)
    return np.fromiter((frequent.get(w, rare) for w in words), np.int32, len(words))


def fit(docs: DataFrame, settings: Settings | None = None) -> Model:
    """Count the words of ``docs`` (doc_id, text) and train the network on them."""
    s = settings or Settings()
    texts = docs.select("text")
    counts = reliable(texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    whole = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    top = _most_frequent(counts.where(F.col("word") != F.lit(END)), s.frequent)
    frequent = {bytes(END): 0} | {bytes(r["word"]): i for i, r in enumerate(top, 1)}
    tokens = whole["tokens"] or 0
    ends = counts.where(F.col("word") == F.lit(END)).first()
    frequent_counts = np.array([ends["n"] if ends else 0] + [r["n"] for r in top], float)

    def distinct_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_ids(words_of(t.as_py()), frequent)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array([f[f < len(frequent)].astype("<i4").tobytes() for f in found], pa.binary())], ["ids"])

    topic = _topics(reliable(texts.mapInArrow(distinct_ids, "ids binary")), len(frequent), s.topics)
    # Bands hold equal shares of the words' occurrences.
    band = np.minimum((np.cumsum(frequent_counts) / max(1, frequent_counts.sum()) * s.bands).astype(int), s.bands - 1)
    classes = np.append(topic * s.bands + band, s.classes - 2)
    classes[0] = s.classes - 1
    shares = np.bincount(classes, np.append(frequent_counts, tokens - frequent_counts.sum()), s.classes) + 1
    model = Model(s, counts, tokens, whole["distinct"], frequent, frequent_counts, classes, Recurrence.start(s.classes, s.hidden, shares / shares.sum()))
    _train_everywhere(texts, model)
    return model


def text_windows(classes: np.ndarray, window: int) -> np.ndarray:
    """Rows of ``window`` + 1 classes in which each class but the first follows another once; -1 fills the last."""
    n = max(1, -(-(len(classes) - 1) // window))
    padded = np.full(n * window + 1, -1, np.int16)
    padded[: len(classes)] = classes
    return np.lib.stride_tricks.sliding_window_view(padded, window + 1)[::window]


def _train_everywhere(texts: DataFrame, model: Model) -> None:
    """Rounds of training in all tasks at once, each ended by averaging the weights."""
    s, frequent, classes = model.settings, model.frequent, model.classes

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, out = [], []
            for text in batch["text"]:
                words = [END, *words_of(text.as_py()), END]
                cut = text_windows(classes[_ids(words, frequent)], s.window)
                first = zlib.crc32(b" ".join(words)) % s.rounds  # short texts are spread over the rounds, too
                for i in range(min(s.rounds, len(cut))):
                    turns.append((first + i) % s.rounds)
                    out.append(cut[i :: s.rounds].astype("<i2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(turns, pa.int32()), pa.array(out, pa.binary())], ["turn", "windows"])

    cut = reliable(texts.mapInArrow(windows, "turn int, windows binary"))
    for turn in range(s.rounds):
        weights = model.weights

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            net = Recurrence(s.classes, s.hidden, weights.copy())

            def parts() -> Iterator[np.ndarray]:
                for batch in batches:
                    rows = np.frombuffer(b"".join(batch["windows"].to_pylist()), "<i2").reshape(-1, s.window + 1)
                    mixed = np.random.default_rng(turn).permutation(len(rows))  # or a step would see one text only
                    for i in range(0, len(rows), s.batch):
                        yield rows[mixed[i : i + s.batch]].astype(np.int64)

            if seen := train(net, parts(), s.rate / (1 + turn)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(weights))), pa.array(net.weights.astype(float)), pa.array(np.full(len(weights), seen))], ["place", "weight", "seen"]
                )

        learned = cut.where(F.col("turn") == turn).select("windows").mapInArrow(learn, "place long, weight double, seen long").groupBy("place")
        mean = learned.agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).orderBy("place").collect()
        if mean:
            model.weights = np.array([r["weight"] for r in mean], np.float32)


def class_scores(net: Recurrence, texts: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log-probability of each whole sequence of classes, ``end`` being known before it."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    scores, state = np.zeros(len(texts)), np.zeros((len(texts), net.hidden), np.float32)
    before = np.full(len(texts), end)
    starts = np.cumsum([0, *sizes[:-1]])
    joined = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, int)
    active = len(texts)
    for t in range(sizes[0] if len(texts) else 0):
        while sizes[active - 1] <= t:
            active -= 1
        state, _ = net.step(before[:active], state[:active])
        before = joined[starts[:active] + t]
        scores[order[:active]] += net.log_shares(state)[np.arange(active), before]
    return scores


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``n_tokens`` counts the words and the end; ``n_known`` those that training
    saw. ``base_score`` is the log10 probability under word frequencies alone,
    ``score`` that under the model. Null and empty texts consist of their end.
    """
    s, frequent, seen, classes = model.settings, model.frequent, model.frequent_counts, model.classes
    net, rare_id = model.net(), len(model.frequent)
    logs = np.log10(seen + 0.1)
    in_class = np.bincount(classes[:-1], seen, s.classes)[classes[:-1]]
    shares = np.log10(np.maximum(seen, 1) / np.maximum(in_class, 1))
    rare_total = np.log10(model.tokens - seen.sum() + 0.1 * (model.distinct - (seen > 0).sum() + 1))

    def measure(texts: list[str | None]) -> list[dict]:
        ids, rare = [], []
        for text in texts:
            words = words_of(text)
            found = _ids([*words, END], frequent)
            ids.append(found)
            rare.append([xxhash.xxh64_intdigest(words[i], 42) for i in np.flatnonzero(found == rare_id)])
        scores = class_scores(net, [classes[i] for i in ids], s.classes - 1) / np.log(10)
        out = []
        for i, r, score in zip(ids, rare, scores, strict=True):
            often = i[i < rare_id]
            out.append({
                "n_tokens": len(i), "often_known": int((seen[often] > 0).sum()), "often_log": float(logs[often].sum()),
                "partial": float(score + shares[often].sum() - len(r) * rare_total), "rare": np.array(r, "<u8").view("<i8"),
            })
        return out

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_tokens", pa.int64()), ("often_known", pa.int64()), ("often_log", pa.float64()), ("partial", pa.float64()), ("rare", pa.list_(pa.int64()))])
        for texts in batches:
            yield pa.array([m for i in range(0, len(texts), 2048) for m in measure(texts[i : i + 2048].to_pylist())], kind)

    measured.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    fields = "struct<n_tokens:long,often_known:long,often_log:double,partial:double,rare:array<long>>"
    found = docs.select("doc_id", F.arrow_udf(measured, fields)("text").alias("m")).select("doc_id", "m.*")
    found = reliable(found.withColumn("row", F.monotonically_increasing_id()))

    # Rare words fetch their counts.
    counts = model.counts.select(F.xxhash64("word").alias("word"), "n")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log")
    )
    total = float(np.log10(model.tokens + 0.1 * (model.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("often_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("often_log") + rare_log - F.col("n_tokens") * total).alias("base_score"),
        (F.col("partial") + rare_log).alias("score"),
    )
