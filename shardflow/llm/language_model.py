"""Language-model scores of documents: a word baseline and a causal attention model.

The baseline counts the words of all training documents.  The model reads
SentencePiece ids.  One layer of causal self-attention over the words before, trained in
numpy, predicts the classes of the next word's pieces, one class of pieces used together, and the
piece's share of its class completes its probability.  Within a word, what often follows in the training
documents comes first: the discounted frequency of a piece after the word so
far, then after the piece before it.  The attention model shares out the rest.

Frequencies, classes and attention weights all come from all training documents: every
task learns from its own, and the results are added up or averaged.  Long
texts are read in overlapping windows: the first words of a window are
context only, so each word is predicted once.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.pieces import piece_model
from shardflow.llm.quality import adam_step
from shardflow.llm.samples import fold
from shardflow.llm.tables import written
from shardflow.llm.words import as_bytes, mix, slices

WINDOW, CONTEXT, WIDTH, CLASSES = 32, 8, 16, 64
BEGIN, END = 1, 2
FREQUENT_WORD, FREQUENT_STEP = 2e-6, 2e-6
DISCOUNT = 0.75
MEMO_SIZE, MEMO_LENGTH = 200_000, 40
LEARNT_BYTES = 1 << 20
PIECE = np.dtype([("id", np.int32), ("step", np.float32), ("rest", np.float32), ("first", np.int32)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def encode_words(pieces: sentencepiece.SentencePieceProcessor, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and where each word starts."""
    found = pieces.encode([w.decode() for w in words], num_threads=1)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
    return np.fromiter((i for x in found for i in x), dtype=np.int64, count=starts[-1]), starts


def words_so_far(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number that stands for a word's pieces up to each piece."""
    lengths = np.diff(starts)
    place = np.arange(len(ids)) - np.repeat(starts[:-1], lengths)
    powers = np.full(lengths.max(initial=0) + 1, _BASE)
    total = np.concatenate([[np.uint64(0)], np.cumsum((ids + 1).astype(np.uint64) * np.multiply.accumulate(powers)[place], dtype=np.uint64)])
    return mix(total[1:] - np.repeat(total[starts[:-1]], lengths)).view(np.int64)


def step_keys(context: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Number that stands for a piece after a context."""
    return mix(context.astype(np.int64).view(np.uint64) * _BASE + piece.astype(np.uint64) + np.uint64(1)).view(np.int64)


class Lookup:
    """Values by 64-bit keys, held as two sorted arrays; ``default`` for all other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self.keys, self.values, self.default = keys[order], values[order].astype(np.float32), np.float32(default)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), self.default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


class AttentionModel:
    """Probability of piece sequences.

    ``weights``: embeddings, places, query, key, value and output weights of the
    attention layer.  ``classes`` and ``share``: class of every piece and its
    share of it.  ``steps``: discounted chance of a piece after a context within
    a word, which is either the word so far or the piece before.  ``rests``: what
    these chances leave after a context.
    """

    def __init__(self, vocabulary: bytes, steps: Lookup, rests: Lookup):
        self.vocabulary, self.steps, self.rests = vocabulary, steps, rests
        self.classes = self.share = np.empty(0)
        self.weights: list[np.ndarray] = []
        self.pieces, self.memo = None, {}

    def read(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Pieces of each text's words, each with its chance within the word and with what is left after it.

        New words of all texts are looked up together; short ones are remembered.
        """
        memo = self.memo
        new = list({w for words in texts for w in words if w not in memo})
        if new:
            self.pieces = self.pieces or sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary)
            ids, starts = encode_words(self.pieces, new)
            rows = np.zeros(len(ids), dtype=PIECE)
            rows["id"] = ids
            far, near = words_so_far(ids, starts), ids
            after_far, after_near = self.rests(far), self.rests(near)
            rows["rest"] = after_far * after_near
            rows["step"][1:] = self.steps(step_keys(far[:-1], ids[1:])) + after_far[:-1] * self.steps(step_keys(near[:-1], ids[1:]))
            first = starts[:-1][np.diff(starts) > 0]
            rows["step"][first], rows["first"][first] = 0, 1
            packed, ends = rows.tobytes(), (starts * PIECE.itemsize).tolist()
            memo.update((w, packed[a:b]) for w, a, b in zip(new, ends, ends[1:], strict=False))
        out = [np.frombuffer(b"".join(map(memo.__getitem__, words)), dtype=PIECE) for words in texts]
        if len(memo) > MEMO_SIZE:
            memo.clear()
        for word in new:
            if len(word) > MEMO_LENGTH:
                memo.pop(word, None)
        return out

    def log_probability(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log10 probability of each text, given as its words, with its end."""
        read = LaidOut(self.read(texts))
        out = np.zeros(len(texts))
        for at in range(0, len(read.windows), 64):
            context, pieces, row = read.part(np.arange(at, min(at + 64, len(read.windows))))
            ids = read.ids[pieces]
            chance = class_chances(attend(self.weights, context)[0])
            log = np.log10(read.step[pieces] + read.rest[pieces] * chance[row, self.classes[ids]] * self.share[ids])
            out += np.bincount(read.text[pieces], log, minlength=len(texts))
        return out


class LaidOut:
    """Texts as one row of pieces, and the windows of words that cover them.

    ``rest`` is what the piece before leaves.  Every text has one more word, its end.  A window
    predicts ``WINDOW - CONTEXT`` words, each from those before it; the ``CONTEXT`` words before are only read.
    """

    def __init__(self, read: list[np.ndarray]):
        end = np.array([(END, 0, 1, 1)], dtype=PIECE)
        rows = np.concatenate([x for text in read for x in (text, end)] or [end[:0]])
        self.ids, self.step = rows["id"].copy(), rows["step"].copy()
        sizes = np.array([len(t) + 1 for t in read], dtype=np.int64)
        self.text = np.repeat(np.arange(len(read), dtype=np.int32), sizes)
        self.rest = np.concatenate([np.ones(1, dtype=np.float32), rows["rest"]])[:-1]
        self.rest[np.cumsum(sizes) - sizes] = 1
        self.begin = np.append(np.flatnonzero(rows["first"]), len(rows))
        edge = lambda at: np.append(self.ids[at], BEGIN)  # the last stands for all before a text
        self.ends = np.stack([edge(self.begin[:-1]), edge(self.begin[1:] - 1)])
        words = np.bincount(self.text[self.begin[:-1]], minlength=len(read))
        scored = WINDOW - CONTEXT
        count = -(-words // scored)
        text = np.repeat(np.arange(len(read)), count)
        self.start = (np.cumsum(words) - words)[text]
        self.windows = self.start + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * scored
        self.stop = np.minimum(self.windows + scored, self.start + words[text])

    def part(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edge pieces of the words that some windows read, the pieces that they predict, and the place that predicts each."""
        first, stop = self.windows[chosen], self.stop[chosen]
        words = first[:, None] + np.arange(-CONTEXT - 1, WINDOW - CONTEXT - 1)
        words[(words < self.start[chosen, None]) | (words >= stop[:, None])] = -1
        low, high = self.begin[first], self.begin[stop]
        sizes = high - low
        pieces = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        lengths = np.diff(self.begin)
        places = np.flatnonzero(np.arange(WINDOW - CONTEXT) < (stop - first)[:, None])
        target = np.arange(len(places)) + np.repeat(first - np.cumsum(stop - first) + stop - first, stop - first)
        return self.ends[:, words], pieces, np.repeat(places, lengths[target])


_PAST = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))[CONTEXT:]


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place, of values held within what single precision can sum."""
    return np.exp(np.clip(x, -20, 20, out=x), out=x)


def class_chances(logits: np.ndarray) -> np.ndarray:
    """Chance of every class, one row per place."""
    p = _exp(logits)
    p /= (p @ np.ones(p.shape[1], dtype=np.float32))[:, None]
    return p


def attend(weights: list[np.ndarray], context: np.ndarray):
    """Class logits after the places from ``CONTEXT`` on, one row per place, and what the gradient needs.

    A word is the sum of its first and its last piece.
    """
    embed, place, query, key, value, output = weights
    flat = lambda y, w: (y.reshape(-1, WIDTH) @ w).reshape(*y.shape[:2], -1)
    x = np.take(embed, context[0], axis=0)
    x += np.take(embed, context[1], axis=0)
    x += place
    late = np.ascontiguousarray(x[:, CONTEXT:])
    q, k, v = flat(late, query / np.float32(math.sqrt(WIDTH))), flat(x, key), flat(x, value)
    a = _exp(q @ k.transpose(0, 2, 1))
    a *= _PAST
    a /= (a @ np.ones(WINDOW, dtype=np.float32))[:, :, None]
    h = (late + a @ v).reshape(-1, WIDTH)
    return h @ output[:-1] + output[-1], x, late, q, k, v, a, h


def first_weights(size: int) -> list[np.ndarray]:
    """Small random weights for a vocabulary of ``size`` pieces, the same on every call."""
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return [draw(size, WIDTH), draw(WINDOW, WIDTH), *(draw(WIDTH, WIDTH) for _ in range(3)), draw(WIDTH + 1, CLASSES)]


def gradients(model: AttentionModel, weights: list[np.ndarray], read: LaidOut, chosen: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean loss over some windows.

    A piece counts by how far the attention model, and not the word so far, has to explain it.
    """
    context, pieces, row = read.part(chosen)
    ids = read.ids[pieces]
    alone = read.rest[pieces] * model.share[ids] / CLASSES
    weight = alone / (alone + read.step[pieces])
    logits, x, late, q, k, v, a, h = attend(weights, context)
    p = class_chances(logits)
    wanted = np.bincount(row * CLASSES + model.classes[ids], weight, minlength=p.size).reshape(p.shape).astype(np.float32)
    p *= wanted.sum(1, keepdims=True)
    p -= wanted
    p /= max(weight.sum(), np.float32(1))
    root = np.float32(math.sqrt(WIDTH))
    dh = (p @ weights[5][:-1].T).reshape(late.shape)
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(2, keepdims=True))
    dq, dk, dv = ds @ k / root, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
    dx = dk @ weights[3].T + dv @ weights[4].T
    dx[:, CONTEXT:] += dh + dq @ weights[2].T
    flat = lambda y: y.reshape(-1, y.shape[2])
    used = context.ravel()
    order = np.argsort(used, kind="stable")
    starts = np.flatnonzero(np.diff(used[order], prepend=-1))
    embed = np.zeros_like(weights[0])
    embed[used[order[starts]]] = np.add.reduceat(flat(dx)[order % (len(used) // 2)], starts)
    return [embed, dx.sum(0), flat(late).T @ flat(dq), flat(x).T @ flat(dk), flat(x).T @ flat(dv), np.vstack([h.T @ p, p.sum(0)])]


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, with ``n`` of the empty word the number of texts: each has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in slices(batches, "text"):
            for text in as_bytes(part.column("text")):
                found.update(_words(text))
            found[b""] += part.num_rows
            if len(found) > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def step_counts(counts: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(context, piece, n)``: how often a piece follows a context in the counted words.

    Contexts are the piece before, by its id, and the word so far, by its hash.
    Before the first piece the context is -1; after the last, the piece is END.
    """
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in slices(batches, "word"):
            ids, starts = encode_words(pieces, batch.column("word").to_pylist())
            n = np.repeat(batch.column("n").to_numpy(), np.diff(starts)).astype(float)
            first = starts[:-1][np.diff(starts) > 0]
            following = np.append(ids[1:], END)
            following[first[1:] - 1] = END
            contexts = np.concatenate([np.full(len(first), -1), ids, words_so_far(ids, starts)])
            rows = [contexts, np.concatenate([ids[first], following, following]), np.concatenate([n[first], n, n])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["context", "piece", "n"])

    return counts.mapInArrow(count, "context long, piece long, n double").groupBy("context", "piece").agg(F.sum("n").alias("n"))


def add_up(texts: DataFrame, model: AttentionModel, learn: Callable[[AttentionModel, Iterator[LaidOut]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of what ``learn`` makes of a task's texts, which come laid out, a few at a time.

    Tasks add their arrays up among themselves first, so the driver gets few.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        read = (LaidOut(model.read([_words(t) for t in as_bytes(part.column("text"))])) for part in slices(batches, "text", LEARNT_BYTES))
        yield pa.RecordBatch.from_arrays([pa.array([learn(model, read).tobytes()], pa.binary())], ["sums"])

    sums = texts.select("text").mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row[0], dtype=np.float64))
    return sums.treeReduce(lambda x, y: x + y, 3)


def piece_topics(texts: DataFrame, model: AttentionModel, lower: np.ndarray, frequent: int = 256, axes: int = 3) -> np.ndarray:
    """One of ``2**axes`` topics for every piece, such as the language it is used in.

    Every frequent piece has a random direction.  A piece lies where the frequent pieces near it
    point to, on average over all texts; its topic says on which side of each main axis that is.
    """
    size = len(lower)
    directions = np.zeros((size, WIDTH), dtype=np.float32)
    directions[np.argsort(-lower, kind="stable")[:frequent]] = np.random.default_rng(3).choice(np.float32([-1, 1]), (frequent, WIDTH))

    def place(_: AttentionModel, read: Iterator[LaidOut]) -> np.ndarray:
        found = np.zeros((WIDTH + 1, size))
        for part in read:
            start = part.begin[part.windows]
            if not len(start):
                continue
            near = np.add.reduceat(directions[part.ids], start)
            near /= np.sqrt((near * near).sum(1, keepdims=True)) + 1
            lengths = np.diff(np.append(start, len(part.ids)))
            for k, side in enumerate(near.T):
                found[k] += np.bincount(part.ids, np.repeat(side, lengths), minlength=size)
            found[WIDTH] += np.bincount(part.ids, minlength=size)
        return found.ravel()

    *spots, n = add_up(texts, model, place).reshape(WIDTH + 1, size)
    spots = np.array(spots).T
    spots -= n[:, None] * (spots.sum(0) / max(n.sum(), 1))
    sides = spots @ np.linalg.eigh(spots.T @ (spots / np.maximum(n, 1)[:, None]))[1][:, -axes:] > 0
    return sides @ (1 << np.arange(axes))


def train_attention(texts: DataFrame, model: AttentionModel, words: int, batch: int = 256) -> list[np.ndarray]:
    """Fit the attention weights to all words of all texts.

    Every task takes gradient steps on its own texts, and the weights of all tasks are averaged, each by the
    windows it read.  That happens three times, on a 16th of the texts, on a quarter and on the rest.  Texts of fewer than
    10 million words in all are gone through several times.
    """
    repeats = min(max(1, -(-10_000_000 // max(words, 1))), 100)
    model.weights = first_weights(len(model.classes))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(16))
    for low, high, rate in ((0, 1, 0.01), (1, 5, 0.01), (5, 16, 0.005)):

        def fit(model: AttentionModel, read: Iterator[LaidOut], rate: float = rate) -> np.ndarray:
            rng = np.random.default_rng(7)
            weights = [w.copy() for w in model.weights]
            first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
            steps = seen = 0
            for texts in read:
                seen += len(texts.windows)
                for _ in range(repeats):
                    order = rng.permutation(len(texts.windows))
                    for at in range(0, len(order), batch):
                        steps += 1
                        found = gradients(model, weights, texts, np.sort(order[at : at + batch]))
                        adam_step(weights, found, first, second, steps, rate)
            return np.append(np.concatenate([w.ravel() for w in weights]).astype(np.float64) * seen, seen)

        *total, seen = np.split(add_up(texts.where(part.between(low, high - 1)), model, fit), np.cumsum([w.size for w in model.weights]))
        if seen[0]:
            model.weights = [(t / seen[0]).reshape(w.shape).astype(np.float32) for t, w in zip(total, model.weights, strict=True)]
    return model.weights


def train_model(docs: DataFrame, counts: DataFrame, texts: int, words: int, vocabulary: bytes) -> AttentionModel:
    """The model of all ``docs``, which are ``texts`` with ``words`` in all, counted in ``counts``.

    Steps within words that make up at least 2 in 1,000,000 pieces are kept, so they are at most 1,000,000.
    """
    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).get_piece_size()
    every = written(step_counts(counts.where(F.octet_length("word") > 0), vocabulary))
    near = F.col("context").between(-1, size - 1)
    single = every.where(near & (F.col("piece") != END)).groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(size)
    found[single["piece"].to_numpy(dtype=np.int64)] = single["n"]
    frequent = (F.col("context") != -1) & (F.col("piece") != END) & (F.col("n") >= FREQUENT_STEP * found.sum())
    kept = every.where(frequent).withColumn("n", F.col("n") - DISCOUNT)
    totals = every.groupBy("context").agg(F.sum("n").alias("total"), F.sum(F.when(frequent, F.col("n") - DISCOUNT)).alias("kept")).where("kept > 0")
    steps = kept.join(totals.drop("kept"), "context").select("context", "piece", "n", (F.col("n") / F.col("total")).alias("chance"), near.alias("near")).toPandas()
    rests = totals.select("context", (1 - F.col("kept") / F.col("total")).alias("rest")).toPandas()
    explained = [np.bincount(x["piece"].astype(np.int64), x["n"], minlength=size) for x in (steps[steps["near"]], steps[~steps["near"]])]
    found[END] = texts
    lower = np.maximum(found - np.maximum(*explained), 0) + 0.5  # what the steps leave to the attention model
    keys = step_keys(steps["context"].to_numpy(dtype=np.int64), steps["piece"].to_numpy(dtype=np.int64))
    model = AttentionModel(vocabulary, Lookup(keys, steps["chance"].to_numpy(dtype=float), 0), Lookup(rests["context"].to_numpy(dtype=np.int64), rests["rest"].to_numpy(dtype=float), 1))
    order = np.lexsort([-lower, piece_topics(docs, model, lower)]) if texts else np.arange(size)
    mass = np.cumsum(lower[order])
    classes = model.classes = np.empty(size, dtype=np.int64)
    classes[order] = np.minimum(mass / mass[-1] * CLASSES, CLASSES - 1).astype(np.int64)
    model.share = (lower / np.bincount(classes, lower, minlength=CLASSES)[classes]).astype(np.float32)
    model.weights = train_attention(docs, model, words) if texts else first_weights(size)
    return model


def score_texts(docs: DataFrame, folds: int = 5, held_out: int = 1, model_path: str | None = None) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    Documents outside fold ``held_out`` are learnt from.  Tokens are words
    between white space with A-Z in lower case, and one end per text; a null text
    has only the end.  ``base_score`` sums the log10 shares of the tokens among
    the training tokens, with half a count added; ``score`` is the attention
    model's log10 probability of the same words.

    Words that make up at least 2 in 1,000,000 are at most 500,000, so every task
    holds them; all rarer ones are joined to their counts.
    """
    serve_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"))
    counts = written(word_counts(docs.where(~F.col("held_out"))))
    row = counts.agg(F.sum("n").alias("all"), F.count("*").alias("distinct"), F.max(F.when(F.octet_length("word") == 0, F.col("n"))).alias("texts")).first()
    total, texts = row["all"] or 0, row.texts or 0
    distinct = row.distinct if texts else row.distinct - (row.distinct > 0)
    denominator = total + 0.5 * (distinct + 1)
    often = counts.where((F.col("n") >= FREQUENT_WORD * total) & (F.octet_length("word") > 0)).toPandas()
    frequent = dict(zip(map(bytes, often["word"]), np.log10((often["n"].to_numpy(dtype=float) + 0.5) / (denominator or 1)).tolist(), strict=True))
    attention = train_model(docs.where(~F.col("held_out")), counts, texts, total, piece_model(model_path))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, attention))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, model = shared.value
        end = math.log10((texts + 0.5) / denominator)
        for part in slices(batches, "text"):
            listed = [_words(t) for t in as_bytes(part.column("text"))]
            sums, found, rare = [], [], []
            for words in listed:
                values = list(map(logs.get, words))
                rest = Counter(w for w, v in zip(words, values, strict=True) if v is None)
                sums.append(end + sum(v for v in values if v is not None))
                found.append(len(words) - rest.total() + (texts > 0))
                rare.append([{"word": w, "k": k} for w, k in rest.items()])
            scores = model.log_probability(listed)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("held_out"),
                    pa.array([len(w) + 1 for w in listed], pa.int64()),
                    pa.array(found, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(scores, pa.float64()),
                    pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())]))),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, known long, base double, score double, rare array<struct<word:binary,k:long>>")
    rows = scored.withColumn("row", F.monotonically_increasing_id()).select("*", F.posexplode_outer("rare").alias("at", "x")).drop("rare")
    lead = F.coalesce(F.col("at"), F.lit(0)) == 0
    rows = rows.select(
        "row", F.col("x.word").alias("word"), F.col("x.k").alias("k"), *(F.when(lead, F.col(c)).alias(c) for c in ("doc_id", "held_out", "n_tokens", "known", "base", "score"))
    )
    joined = rows.join(counts, "word", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(denominator or 1)))
    return (
        joined.groupBy("row")
        .agg(
            *(F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "score")),
            (F.max("known") + F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("k"))), F.lit(0))).alias("n_known"),
            (F.max("base") + F.coalesce(F.sum(F.col("k") * log), F.lit(0.0))).alias("base_score"),
        )
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_likelihood(spark, tables_dir: str) -> DataFrame:
    """Baseline and attention-model log-probability of every document."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
