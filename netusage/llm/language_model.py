"""Pseudo-likelihood of documents under a bidirectional window network.

The network predicts each token from the tokens on both sides of it: the
embeddings of its neighbours, weighted by their distance, give a hidden layer,
and that the token in two steps.  Classes are bands of about equal frequency;
within its class a token is singled out by binary decisions, each of which
depends on the hidden layer too.
"""

from __future__ import annotations

import dataclasses
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import documents, stored, to_batches
from netusage.llm.tokens import encoder

OFFSETS = (-2, -1, 1, 2)
MARGIN = max(OFFSETS)
ROWS, HIDDEN, CLASSES = 4096, 16, 64
"""Embedding rows (ids share them; row 0 stands for the outside of a document), hidden units, token classes."""

SLICE = 4096
"""Tokens scored at once; few enough that a task uses the same memory again instead of asking for more each time."""
STEP = 2048
"""Neighbouring tokens that one step of training learns from."""


@dataclasses.dataclass
class Choices:
    """Embedding row and class of every id, and the decisions that lead to the id within its class.

    ``rows`` ends with the row of -1, the outside of a document.

    Decisions of id x are ``nodes[first[x] : first[x] + steps[x]]``, each with the
    side (1 or -1) that x is on.  ``odds`` has the log odds of side 1 by corpus
    counts, so that a decision that has learnt nothing gives every id its share.
    """

    rows: np.ndarray
    classes: np.ndarray
    first: np.ndarray
    steps: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Choices:
        """From corpus counts by id; an id never seen counts as half a token."""
        counts = counts + 0.5
        size, order = len(counts), np.argsort(-counts, kind="stable")
        classes = np.empty(size, np.int64)
        middle = np.cumsum(counts[order]) - counts[order] / 2
        classes[order] = (middle / counts.sum() * CLASSES).astype(np.int64).clip(0, CLASSES - 1)
        # Huffman trees: frequent ids take few decisions.
        above, side, odds = np.full(2 * size, -1), np.zeros(2 * size, np.float32), []
        for members in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1):
            heap = list(zip(counts[members].tolist(), members.tolist(), strict=True))
            heapq.heapify(heap)
            while len(heap) > 1:
                (less, one), (more, other) = heapq.heappop(heap), heapq.heappop(heap)
                above[[one, other]], side[one], side[other] = size + len(odds), 1, -1
                heapq.heappush(heap, (less + more, size + len(odds)))
                odds.append(np.log(less / more))
        ids, at, found = np.arange(size), np.arange(size), []
        while len(ids := ids[inner := above[at] >= 0]):
            at = at[inner]
            found.append((ids, above[at] - size, side[at]))
            at = above[at]
        ids, nodes, sides = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), int)
        steps, order = np.bincount(ids, minlength=size), np.argsort(ids, kind="stable")
        rows = np.append(np.arange(size) % (ROWS - 1) + 1, 0)
        return cls(rows, classes, np.cumsum(steps) - steps, steps.astype(np.int16), nodes[order], sides[order], np.array(odds, np.float32))

    def path(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Nodes and sides of all decisions of ``tokens``, which come by falling number of decisions.

        First the first decision of every token that has one, then all second ones
        and so on; the list says how many tokens have each.
        """
        first, steps = self.first.take(tokens), np.bincount(self.steps.take(tokens))
        many = (len(tokens) - np.cumsum(steps)[:-1]).tolist()
        places = np.concatenate([first[:0], *(first[:m] + i for i, m in enumerate(many))])
        return self.nodes.take(places), self.sides.take(places), many


def start(known: Choices) -> dict[str, np.ndarray]:
    """The same first parameters in every task."""
    random = np.random.default_rng(7)
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    zeros = lambda *shape: np.zeros(shape, np.float32)
    return {
        "embed": normal(ROWS, HIDDEN), "near": np.ones((len(OFFSETS), HIDDEN), np.float32), "bias": zeros(HIDDEN),
        "out": np.concatenate([normal(HIDDEN, CLASSES), zeros(1, CLASSES)]),
        "turn": zeros(len(known.odds), HIDDEN), "odds": known.odds.copy(),
    }


@dataclasses.dataclass
class Pass:
    """What the network makes of a run of ids.

    ``embedded`` and ``units`` (the hidden layer and a row of ones) have a column
    per id, which keeps numpy's inner loops long.  ``inside`` lists the columns of
    tokens by falling number of decisions; ``agree`` has the log odds of each
    decision's right side.
    """

    out: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    embedded: np.ndarray
    units: np.ndarray
    inside: np.ndarray
    many: list[int]
    nodes: np.ndarray
    sides: np.ndarray
    repeated: np.ndarray
    turns: np.ndarray
    agree: np.ndarray

    def class_chances(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every column, e to the score of each class, and their sum.

        Then where the column's own class stands in the flat array, and its score.
        """
        scores = self.out.T @ self.units
        # The hidden layer is within -1 and 1, so the weights bound the scores.
        if np.abs(self.out).sum(axis=0).max() > 40:
            scores -= scores.max(axis=0)
        own = self.classes * len(self.rows) + np.arange(len(self.rows))
        fit = scores.reshape(-1).take(own)
        np.exp(scores, out=scores)
        return scores, scores.sum(axis=0), own, fit

    @property
    def logs(self) -> np.ndarray:
        """log P of each token."""
        _, total, _, fit = self.class_chances()
        found = fit.take(self.inside).astype(np.float64) - np.log(total.take(self.inside))
        add_steps(found, np.minimum(self.agree, 0) - np.log1p(np.exp(-np.abs(self.agree))), self.many)
        return found.take(np.argsort(self.inside))


def forward(p: dict[str, np.ndarray], known: Choices, ids: np.ndarray) -> Pass:
    """Predict the tokens of ``ids``, which has -1 between documents and ``MARGIN`` more ids on both sides."""
    rows = known.rows.take(ids)
    embedded = np.ascontiguousarray(p["embed"].take(rows, axis=0).T)
    units = np.ones((HIDDEN + 1, len(ids)), np.float32)
    hidden, part = units[:-1], np.empty_like(embedded)
    hidden[:] = p["bias"][:, None]
    # One after the other in memory, rows shift as a whole; what crosses into the next stays within its margin.
    whole = hidden.reshape(-1)[MARGIN:-MARGIN]
    for near, offset in zip(p["near"], OFFSETS, strict=True):
        whole += np.multiply(embedded, near[:, None], out=part).reshape(-1)[MARGIN + offset :][: len(whole)]
    np.tanh(hidden, out=hidden)
    inside = np.flatnonzero(ids[MARGIN:-MARGIN] >= 0) + MARGIN
    inside = inside.take(np.argsort(-known.steps.take(ids.take(inside)), kind="stable"))
    nodes, sides, many = known.path(ids.take(inside))
    places = np.concatenate([inside[:0], *(inside[:m] for m in many)])
    repeated, turns = np.ascontiguousarray(hidden.T).take(places, axis=0), p["turn"].take(nodes, axis=0)
    agree = sides * (np.einsum("nh,nh->n", repeated, turns) + p["odds"].take(nodes))
    return Pass(p["out"], rows, known.classes.take(ids), embedded, units, inside, many, nodes, sides, repeated, turns, agree)


def add_steps(sums: np.ndarray, values: np.ndarray, many: list[int]) -> None:
    """Add to each token of ``sums`` the ``values`` of its decisions, in the order of ``Choices.path``."""
    begin = 0
    for m in many:
        sums[:m] += values[begin : begin + m]
        begin += m


@functools.lru_cache(maxsize=2)
def flat_places(rows: int, width: int) -> np.ndarray:
    """Where the entries of each row stand in the flat table."""
    return np.arange(rows * width).reshape(rows, width)


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``table``; a row may come several times."""
    # Two neighbouring floats add up as one complex number, in half as many steps.
    table, values = table.view(np.complex64), values.view(np.complex64)
    np.add.at(table.reshape(-1), flat_places(*table.shape).take(rows, axis=0).reshape(-1), values.reshape(-1))


def learn(p: dict[str, np.ndarray], known: Choices, ids: np.ndarray, rate: float) -> None:
    """One step of gradient descent on all tokens of ``ids``, given as for ``forward``."""
    f = forward(p, known, ids)
    n, hidden = len(f.inside), f.units[:-1]
    if not n:
        return
    missed = -f.sides / (1 + np.exp(f.agree))
    turned, back = np.zeros((n, HIDDEN), np.float32), np.zeros((len(ids), HIDDEN), np.float32)
    add_steps(turned, f.turns * (missed / n)[:, None], f.many)
    back[f.inside] = turned
    inner, share = np.ascontiguousarray(back.T), np.zeros(len(ids), np.float32)
    share[f.inside] = 1 / n
    # Errors of the classes times ``total``: dividing what they are multiplied with takes fewer steps.
    wrong, total, own, _ = f.class_chances()
    wrong.reshape(-1)[own] -= total
    share /= total
    part = p["out"][:-1] @ wrong
    part *= share
    inner += part
    inner *= 1 - hidden**2
    p["out"] -= rate * (wrong @ (f.units * share).T).T
    p["bias"] -= rate * inner.sum(axis=1)
    # Rare decisions move by a fixed part of their error each time, frequent ones by their mean error.
    moves = -missed * rate * np.minimum(0.06, 0.6 / np.bincount(f.nodes, minlength=1).take(f.nodes)).astype(np.float32)
    np.add.at(p["odds"], f.nodes, moves)
    f.repeated *= moves[:, None]
    add_rows(p["turn"], f.nodes, f.repeated)
    spread, moved, size = np.zeros_like(f.embedded), np.empty_like(f.embedded), f.embedded.size - 2 * MARGIN
    for near, offset in zip(p["near"], OFFSETS, strict=True):
        np.multiply(inner, near[:, None], out=moved)
        spread.reshape(-1)[MARGIN + offset :][:size] += moved.reshape(-1)[MARGIN:-MARGIN]
        near -= rate * np.einsum("hn,hn->h", inner[:, MARGIN:-MARGIN], f.embedded[:, MARGIN + offset :][:, : len(ids) - 2 * MARGIN])
    add_rows(p["embed"], f.rows, np.ascontiguousarray(spread.T) * np.float32(-8 * rate))


def spans(stream: np.ndarray, size: int) -> list[np.ndarray]:
    """Runs of ``size`` places that cover a stream, each with ``MARGIN`` more on both sides."""
    return [stream[i : i + size + 2 * MARGIN] for i in range(0, len(stream) - 2 * MARGIN, size)]


def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Names and sizes of some documents, and their ids with -1 around each."""
    gap, names, held, filled = np.full(MARGIN, -1, np.int64), [], [], 0
    pack = lambda: (names, np.array([len(x) for x in held]), np.concatenate([gap, *(y for x in held for y in (x, gap))]))
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
            names.append(doc_id.as_py())
            held.append(np.frombuffer(ids.as_buffer(), "<u2").astype(np.int64))
            filled += len(held[-1])
            if filled >= 64 * SLICE or len(held) >= 10_000:
                yield pack()
                names, held, filled = [], [], 0
    if held:
        yield pack()


def train(ids: DataFrame, shared: Broadcast[Choices], rate: float = 0.5) -> dict[str, np.ndarray]:
    """Train on all documents: each task learns from every token it has, then parameters are averaged.

    Tasks start from the same parameters; the average weighs them by the tokens
    they hold, and each decision by how often a task met it.  Spark adds
    the parameters up, so the driver receives one network, whatever the number
    of tasks.
    """
    schema = pa.schema([("place", pa.int32()), ("value", pa.float32()), ("tokens", pa.int64())])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, random = shared.value, np.random.default_rng(11)
        p, met = start(known), np.zeros(len(known.classes), np.int64)
        for _, _, stream in streams(batches):
            parts = spans(stream, STEP)
            for i in random.permutation(len(parts)):
                learn(p, known, parts[i], rate)
            met += np.bincount(stream[stream >= 0], minlength=len(met))
        weights = {name: np.full(values.size, met.sum()) for name, values in p.items()}
        turns = np.bincount(known.nodes, np.repeat(met, known.steps), len(p["turn"])).astype(np.int64)
        weights |= {"turn": np.repeat(turns, HIDDEN), "odds": turns}
        values, tokens = (np.concatenate([x[name].ravel() for name in p]) for x in (p, weights))
        places = np.flatnonzero(tokens)
        columns = [places.astype(np.int32), values[places], tokens[places]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    fitted = ids.mapInArrow(fit, "place int, value float, tokens long")
    mean = fitted.groupBy("place").agg((F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")).cast("float").alias("value"))
    found, made = mean.toArrow(), start(shared.value)
    values = np.concatenate([x.ravel() for x in made.values()])
    values[found["place"].to_numpy()] = found["value"].to_numpy()
    ends = np.cumsum([x.size for x in made.values()])
    return {name: part.reshape(made[name].shape) for name, part in zip(made, np.split(values, ends[:-1]), strict=True)}


def score_documents(docs: DataFrame, vocabulary: str, vocabulary_size: int = 50_257) -> DataFrame:
    """Sum of log P(token | both sides) over every token of each text.

    One row per input row: doc_id, n_tokens, log_likelihood and per_token (their
    quotient; higher means more like the corpus).  Null and empty texts have no
    tokens, a sum of 0 and no quotient.  Counts and network come from all
    documents.  Ids are kept in 16 bits, so ``vocabulary_size`` may be at most 65,536.
    """
    if vocabulary_size > 1 << 16:
        raise ValueError("vocabulary_size may be at most 65,536")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(vocabulary)
        short = lambda text: np.frombuffer(to_ids(text), "<u4").astype("<u2").tobytes()
        rows = ((i.as_py(), short(t.as_py())) for b in batches for i, t in zip(b["doc_id"], b["text"], strict=True))
        yield from to_batches(rows, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))

    ids = stored(documents(docs).mapInArrow(encode, "doc_id long, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for x in batch["ids"]:
                np.add.at(seen, np.frombuffer(x.as_buffer(), "<u2"), 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["id", "n"])

    counts = np.zeros(vocabulary_size)
    for token, n in ids.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[token] = n
    context = ids.sparkSession.sparkContext
    shared = context.broadcast(Choices.of(counts))
    model = context.broadcast(train(ids, shared))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sizes, stream in streams(batches):
            logs = np.concatenate([forward(model.value, shared.value, part).logs for part in spans(stream, SLICE)])
            sums = np.diff(np.concatenate([[0], np.cumsum(logs)])[np.concatenate([[0], np.cumsum(sizes)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(sizes), pa.array(sums)], names=["doc_id", "n_tokens", "log_likelihood"]
            )

    scored = ids.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("per_token", F.expr("if(n_tokens > 0, log_likelihood / n_tokens, null)"))
