"""Log-likelihood of documents under a gated recurrent language model.

Every document is read as lower-case words and an end mark.  A recurrent
network reads them one after another and gives the probability of the next one
in two factors: its class, then the word within its class.  Common words are
told apart by the network; all others share a class with words of the same
ending and are drawn from it by their counts, so no word has probability zero.

Word counts cover all documents to learn from.  The weights are learned in
rounds: each task improves the same weights on its own documents by truncated
backpropagation, and the mean of all tasks starts the next round.  Every
document to learn from is used in exactly one round.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.shelves import by_frequency, low_and_high, numbers, one_list, places_of, runs, starts
from cinelake.operators.lineage import stage
from cinelake.operators.ranking import top_k
from cinelake.sources.tables import read_table

#: Common words that the network tells apart, in classes of this many.
COMMON_WORDS, CLASS_WORDS = 512, 64
#: Classes that all other words share by their ending.
ENDING_CLASSES = 39
#: Rounds of training between which the tasks' weights are averaged.
ROUNDS = 4

_HIDDEN = 16
# Documents that are read side by side, and the words between two updates.
_LANES, _STEPS = 192, 32
# Training cuts longer documents, so that none keeps a few lanes busy on its own.
_TRAINING_WORDS = 1024

# Codes: the end mark, the common words, the classes of endings.
_END, _FIRST_ENDING = 0, 1 + COMMON_WORDS
_END_KEY = np.uint64(xxhash.xxh3_64_intdigest("")).astype(np.int64).item()
_CODES = _FIRST_ENDING + ENDING_CLASSES
_WORD_CLASSES = COMMON_WORDS // CLASS_WORDS
_CLASS_OF = np.concatenate([[0], 1 + np.arange(COMMON_WORDS) // CLASS_WORDS, 1 + _WORD_CLASSES + np.arange(ENDING_CLASSES)])

Weights = dict[str, np.ndarray]


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, see :func:`likelihood`.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = likelihood(docs, ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:])


def likelihood(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every row of ``docs``; the model learns from the rows where ``learn`` is true.

    Columns: the id, ``learned``, ``n_tokens`` (words and the end mark),
    ``n_known`` (those that occur in the rows to learn from), ``train_tokens``
    (all tokens of these rows), ``base_score`` (log10 probability from smoothed
    word counts alone) and ``score`` (from the network).

    A null text counts as empty and has only its end mark.  Repeated rows are
    scored and counted each.  With nothing to learn from, all words are
    unknown and have a base score of zero.  Other columns are ignored.
    """
    shelves = stage(_shelved(docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_column).alias("text"))))
    words = shelves.select(F.inline(F.arrays_zip("keys", "uses", "endings"))).filter("uses > 0")
    lexicon = stage(_lexicon(words.groupBy("keys").agg(F.sum("uses").alias("count"), F.min("endings").alias("ending"))))
    # One row for each code, of which there is a fixed number.
    totals = np.zeros((2, _CODES))
    for code, count, types in lexicon.groupBy("code").agg(F.sum("count"), F.count("*")).collect():
        totals[:, code] = count, types
    coded = stage(_coded(shelves, lexicon, totals))
    weights = _trained(coded, totals)
    kind = docs.schema[id_column].dataType.simpleString()
    scores = coded.mapInArrow(
        partial(_scored, weights), f"id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.select(
        F.col("id").alias(id_column), "learned", "n_tokens", "n_known",
        F.lit(int(totals[0].sum())).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def _shelved(rows: DataFrame) -> DataFrame:
    """The documents in shelves: one list of distinct words and, per document, the places of its words in it.

    Place 0 is the end mark, an empty word.  Words go by their 64-bit hashes
    from here on.  ``uses`` counts each word in the documents to learn from,
    ``endings`` has the code of its ending.
    """

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for start, end in runs(pc.binary_length(texts).to_numpy()):
                learned = batch["learned"][start:end]
                sizes, places, words, uses = shelf_words(texts[start:end], learned.to_numpy(zero_copy_only=False))
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "shelf": [number], "ids": one_list(batch["id"][start:end]), "learned": one_list(learned),
                    "sizes": one_list(pa.array(sizes, pa.int32())), **low_and_high(places), "keys": one_list(pa.array(keys)),
                    "uses": one_list(pa.array(uses, pa.int32())), "endings": one_list(pa.array(ending_codes(words), pa.int16())),
                })
                number += 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        shelve, f"shelf long, ids array<{kind}>, learned array<boolean>, sizes array<int>, low binary, high binary, "
        "keys array<long>, uses array<int>, endings array<short>"
    )


def shelf_words(texts: pa.Array, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Tokens per text, the place of every token, the words at these places and their uses where ``learned``."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    words, owner = words.filter(pa.array(filled)).dictionary_encode(), owner[filled]
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    ends = np.cumsum(sizes) - 1
    found = words.indices.to_numpy()
    order, rank = by_frequency(found, len(words.dictionary))
    places = np.zeros(int(sizes.sum()), np.int64)
    inner = np.ones(len(places), bool)
    inner[ends] = False
    places[inner] = 1 + rank[found]
    uses = np.bincount(places[np.repeat(learned, sizes)], minlength=len(order) + 1)
    return sizes, places, pa.concat_arrays([pa.array([""]), words.dictionary.take(pa.array(order))]), uses


def ending_codes(words: pa.Array) -> np.ndarray:
    """The code of each word's last two characters."""
    endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    codes = np.array([_FIRST_ENDING + zlib.crc32(ending.encode()) % ENDING_CLASSES for ending in endings.dictionary.to_pylist()])
    return codes[endings.indices.to_numpy()]


def _lexicon(counts: DataFrame) -> DataFrame:
    """Adds every word's code: its number among the common words, or the class of its ending."""
    common = top_k(counts.filter(F.col("keys") != _END_KEY), [F.desc("count"), F.asc("keys")], COMMON_WORDS, "place")
    coded = counts.join(common.select("keys", "place"), "keys", "left")
    return coded.select("keys", "count", F.when(F.col("keys") == _END_KEY, _END).otherwise(F.coalesce("place", "ending")).cast("int").alias("code"))


def _coded(shelves: DataFrame, lexicon: DataFrame, totals: np.ndarray) -> DataFrame:
    """The shelves with the network's codes instead of places, and what the counts say of each document."""
    words = shelves.select("shelf", F.posexplode("keys").alias("place", "keys"))
    facts = words.join(lexicon, "keys").select(F.col("shelf").alias("of_shelf"), "place", "count", "code")
    tokens, types = totals.sum(axis=1)
    share = np.log10(tokens + 0.5 * (types + 1))
    endings = np.log10(totals[0] + 0.5 * (totals[1] + 1))

    def code(shelf: pa.Table, facts: pa.Table) -> pa.Table:
        codes = shelf["endings"][0].values.to_numpy().astype(np.uint16)
        count, place = np.zeros(len(codes)), facts["place"].to_numpy()
        count[place], codes[place] = facts["count"].to_numpy(), facts["code"].to_numpy()
        of_word = np.log10(count + 0.5)
        in_class = np.where(codes < _FIRST_ENDING, 0, of_word - endings[codes])
        places, first = places_of(shelf, 0), starts(shelf["sizes"][0].values.to_numpy())
        add = lambda of: one_list(pa.array(np.add.reduceat(of[places], first)))
        return pa.table({
            "ids": shelf["ids"], "learned": shelf["learned"], "sizes": shelf["sizes"], "codes": [codes[places].tobytes()],
            "known": add((count > 0).astype(np.int64)), "base": add(of_word - share), "in_class": add(in_class),
        })

    kinds = ", ".join(f"{c} {shelves.schema[c].dataType.simpleString()}" for c in ("ids", "learned", "sizes"))
    return shelves.drop("keys", "uses").groupBy("shelf").cogroup(facts.groupBy("of_shelf")).applyInArrow(
        code, f"{kinds}, codes binary, known array<long>, base array<double>, in_class array<double>"
    )


def _scored(weights: Weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, from rows of whole shelves."""
    for batch in batches:
        for row in range(len(batch)):
            get = lambda name: batch[name][row].values
            sizes = get("sizes").to_numpy()
            model = log_likelihood(weights, numbers(batch["codes"][row], np.uint16), sizes) / np.log(10)
            yield pa.RecordBatch.from_pydict({
                "id": get("ids"), "learned": get("learned"), "n_tokens": sizes.astype(np.int64), "n_known": get("known"),
                "base_score": get("base"), "score": model + get("in_class").to_numpy(),
            })


def _trained(coded: DataFrame, totals: np.ndarray, rounds: int = ROUNDS) -> Weights:
    """Weights after all rounds; between them only one set of weights reaches the Spark driver."""
    weights = first_weights(totals)
    schema = "task int, tokens double, weights binary"
    for turn in range(rounds):
        improved = coded.select("learned", "sizes", "codes").mapInArrow(partial(_improved, weights, turn, rounds), schema)
        for tasks in (16, 1):
            improved = improved.repartition(tasks, "task").mapInArrow(_averaged, schema)
        for mean in improved.collect():
            weights = _unpacked(np.frombuffer(mean["weights"]).astype(np.float32), weights)
    return weights


def _improved(weights: Weights, turn: int, rounds: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trains on every ``rounds``-th document of each shelf that may be learned from."""
    trainer, tokens = Trainer(weights, 0.01 / (1 + turn)), 0
    for batch in batches:
        for row in range(len(batch)):
            sizes, learned = batch["sizes"][row].values.to_numpy(), batch["learned"][row].values.to_numpy(zero_copy_only=False)
            chosen = learned & (np.arange(len(sizes)) % rounds == turn)
            if chosen.any():
                codes = numbers(batch["codes"][row], np.uint16)[np.repeat(chosen, sizes)]
                trainer.learn(codes, sizes[chosen])
                tokens += len(codes)
    if tokens:
        yield _weights_row(tokens, _packed(trainer.weights).astype(np.float64))


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of all given weights, by the tokens behind them; holds one sum at a time."""
    tokens, total = 0.0, 0.0
    for batch in batches:
        for count, values in zip(batch["tokens"].to_pylist(), batch["weights"]):
            tokens, total = tokens + count, total + count * numbers(values, np.float64)
    if tokens:
        yield _weights_row(tokens, total / tokens)


def _weights_row(tokens: float, values: np.ndarray) -> pa.RecordBatch:
    task = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.RecordBatch.from_pydict({"task": task, "tokens": [float(tokens)], "weights": [values.tobytes()]})


def _packed(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _unpacked(values: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([w.size for w in like.values()])
    return {name: part.reshape(w.shape) for (name, w), part in zip(like.items(), np.split(values, ends[:-1]))}


def first_weights(totals: np.ndarray) -> Weights:
    """Weights whose predictions equal the word counts, whatever was read before."""
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    counts, types = totals
    of_code = np.where(np.arange(_CODES) < _FIRST_ENDING, counts + 0.5 * (types > 0), counts + 0.5 * (types + 1))
    of_class = np.bincount(_CLASS_OF, of_code, 1 + _WORD_CLASSES + ENDING_CLASSES)
    log = lambda values: np.log(np.maximum(values, 1e-9)).astype(np.float32)
    return {
        "input": draw(_CODES, 3 * _HIDDEN), "state": draw(_HIDDEN, 3 * _HIDDEN),
        "class": np.zeros((_HIDDEN, len(of_class)), np.float32), "class_bias": log(of_class / max(of_class.sum(), 1)),
        "word": np.zeros((_WORD_CLASSES, _HIDDEN, CLASS_WORDS), np.float32),
        "word_bias": log(of_code[1:_FIRST_ENDING].reshape(_WORD_CLASSES, CLASS_WORDS) / max(counts.max(), 1)),
    }


def windows(sizes: np.ndarray, lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deals texts to lanes of about equal length and yields windows of token places, (step, lane).

    Each lane reads whole texts one after another.  The second array tells
    which places hold a token; lanes leave at the end once they are through,
    so a lane keeps its column from one window to the next.
    """
    first = starts(sizes)
    heap = [(0, lane) for lane in range(min(lanes, len(sizes)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for text in np.argsort(-sizes, kind="stable").tolist():
        length, lane = heapq.heappop(heap)
        dealt[lane].append(text)
        heapq.heappush(heap, (length + int(sizes[text]), lane))
    dealt.sort(key=lambda texts: -sum(int(sizes[t]) for t in texts))
    lengths = np.array([sizes[texts].sum() for texts in dealt])
    order = np.concatenate([np.arange(first[t], first[t] + sizes[t]) for texts in dealt for t in texts])
    first = starts(lengths)
    for start in range(0, int(lengths[0]), _STEPS):
        active = int(np.count_nonzero(lengths > start))
        step = start + np.arange(min(_STEPS, int(lengths[0]) - start))[:, None]
        valid = step < lengths[:active]
        yield order[np.where(valid, first[:active] + step, first[:active])], valid


def _read(w: Weights, before: np.ndarray, opening: np.ndarray, state: np.ndarray) -> dict[str, np.ndarray]:
    """Runs the network over the codes before each token; tokens that open a text find an empty state.

    Results are (step, unit, lane), so that each part of a step lies in one piece of memory.
    """
    steps, lanes = before.shape
    given, keep = _turned(w["input"][before]), (~opening).astype(np.float32)[:, None]
    old, new = np.empty((2, steps, _HIDDEN, lanes), np.float32)
    gates, fresh, recalled = np.empty((steps, 2 * _HIDDEN, lanes), np.float32), np.empty_like(old), np.empty_like(old)
    state, recall = state.T, np.ascontiguousarray(w["state"].T)
    for t in range(steps):
        np.multiply(state, keep[t], out=old[t])
        carried = recall @ old[t]
        gate = np.tanh(given[t, : 2 * _HIDDEN] + carried[: 2 * _HIDDEN], out=gates[t])
        gate += 1
        gate *= 0.5
        recalled[t] = carried[2 * _HIDDEN :]
        np.tanh(given[t, 2 * _HIDDEN :] + gate[:_HIDDEN] * recalled[t], out=fresh[t])
        state = np.add(fresh[t], gate[_HIDDEN:] * (old[t] - fresh[t]), out=new[t])
    return {"keep": keep, "old": old, "new": new, "gates": gates, "fresh": fresh, "recalled": recalled}


def _turned(values: np.ndarray) -> np.ndarray:
    """(step, lane, unit) as (step, unit, lane), or back."""
    return np.ascontiguousarray(values.transpose(0, 2, 1))


def _shifted(codes: np.ndarray) -> np.ndarray:
    """The code before each one; every text ends with an end mark, which thus also stands before the next."""
    return np.concatenate([np.array([_END], codes.dtype), codes[:-1]])


def _marked(length: int, places: np.ndarray) -> np.ndarray:
    marks = np.zeros(length, bool)
    marks[places] = True
    return marks


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Changes the logits to probabilities in place."""
    logits /= _exponentials(logits)[:, None]
    return logits


def _chances(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The probability of one chosen column per row; overwrites the logits."""
    sums = _exponentials(logits)
    return logits[np.arange(len(chosen)), chosen] / sums


def _exponentials(logits: np.ndarray) -> np.ndarray:
    """Exponentiates in place and gives the sum of each row; states stay within -1 and 1, so that logits stay small."""
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    return logits @ np.ones(logits.shape[1], logits.dtype)


def _word_classes(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Where each class of common words stands in a sorted list of classes."""
    bounds = np.searchsorted(classes, np.arange(1, _WORD_CLASSES + 2)).tolist()
    for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            yield number, slice(start, end)


def log_likelihood(w: Weights, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log of the network's probability of each text, whose codes follow each other.

    The state is carried from window to window until the text ends.  Words in
    a class of endings count with the probability of that class alone.
    """
    before, opening, found = _shifted(codes), _marked(len(codes), starts(sizes)), np.zeros(len(codes))
    state = np.zeros((_LANES, _HIDDEN), np.float32)
    for places, valid in windows(sizes, _LANES):
        read = _read(w, before[places], opening[places], state[: places.shape[1]])
        state = read["new"][-1].T
        order = np.flatnonzero(valid)
        order = order[np.argsort(codes[places.ravel()[order]], kind="stable")]
        hidden, places = _turned(read["new"]).reshape(-1, _HIDDEN)[order], places.ravel()[order]
        targets = codes[places]
        classes = _CLASS_OF[targets]
        chance = _chances(hidden @ w["class"] + w["class_bias"], classes)
        for number, rows in _word_classes(classes):
            chance[rows] *= _chances(hidden[rows] @ w["word"][number] + w["word_bias"][number], (targets[rows] - 1) % CLASS_WORDS)
        found[places] = np.log(np.maximum(chance, 1e-30))
    return np.add.reduceat(found, starts(sizes))


def gradients(
    w: Weights, before: np.ndarray, opening: np.ndarray, targets: np.ndarray, valid: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean negative log-likelihood over one window, and the state after it."""
    read = _read(w, before, opening, state)
    order = np.flatnonzero(valid)
    order = order[np.argsort(targets.ravel()[order], kind="stable")]
    hidden, wanted = _turned(read["new"]).reshape(-1, _HIDDEN)[order], targets.ravel()[order]
    classes, every, scale = _CLASS_OF[wanted], np.arange(len(wanted)), np.float32(1 / max(len(wanted), 1))
    error = _softmax(hidden @ w["class"] + w["class_bias"])
    error[every, classes] -= 1
    slope = {"class": hidden.T @ error, "class_bias": _column_sums(error), "word": np.zeros_like(w["word"]), "word_bias": np.zeros_like(w["word_bias"])}
    back = error @ w["class"].T
    for number, rows in _word_classes(classes):
        error = _softmax(hidden[rows] @ w["word"][number] + w["word_bias"][number])
        error[every[: len(error)], (wanted[rows] - 1) % CLASS_WORDS] -= 1
        slope["word"][number], slope["word_bias"][number] = hidden[rows].T @ error, _column_sums(error)
        back[rows] += error @ w["word"][number].T
    outer = np.zeros((*before.shape, _HIDDEN), np.float32)
    outer.reshape(-1, _HIDDEN)[order] = back
    outer = _turned(outer)
    given, carried = np.empty((2, len(before), 3 * _HIDDEN, before.shape[1]), np.float32)
    later = np.zeros_like(outer[0])
    # Factors that need no step before or after them, for the whole window at once.
    reset, update = read["gates"][:, :_HIDDEN], read["gates"][:, _HIDDEN:]
    to_fresh = (1 - update) * (1 - read["fresh"] ** 2)
    to_reset = 2 * read["recalled"] * reset * (1 - reset)
    to_update = 2 * (read["old"] - read["fresh"]) * update * (1 - update)
    for t in reversed(range(len(before))):
        whole = outer[t] + later
        fresh = np.multiply(whole, to_fresh[t], out=given[t, 2 * _HIDDEN :])
        np.multiply(fresh, to_reset[t], out=carried[t, :_HIDDEN])
        np.multiply(whole, to_update[t], out=carried[t, _HIDDEN : 2 * _HIDDEN])
        np.multiply(fresh, reset[t], out=carried[t, 2 * _HIDDEN :])
        later = (whole * update[t] + w["state"] @ carried[t]) * read["keep"][t]
    given[:, : 2 * _HIDDEN] = carried[:, : 2 * _HIDDEN]
    slope["state"] = _turned(read["old"]).reshape(-1, _HIDDEN).T @ _turned(carried).reshape(-1, 3 * _HIDDEN)
    codes = before.ravel()
    order = np.argsort(codes, kind="stable")
    seen, first = np.unique(codes[order], return_index=True)
    slope["input"] = np.zeros_like(w["input"])
    slope["input"][seen] = np.add.reduceat(_turned(given).reshape(-1, 3 * _HIDDEN)[order], first, axis=0)
    return {name: slope[name] * scale for name in w}, read["new"][-1].T


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), rows.dtype) @ rows


class Trainer:
    """Improves a copy of some weights by truncated backpropagation with Adam steps."""

    def __init__(self, weights: Weights, pace: float):
        self._like, self._pace, self._count = weights, pace, 0
        self._values = _packed(weights)
        self._mean, self._square = np.zeros((2, len(self._values)), np.float32)

    @property
    def weights(self) -> Weights:
        return _unpacked(self._values, self._like)

    def learn(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        """One pass over texts whose codes follow each other."""
        counts = -(-sizes // _TRAINING_WORDS)
        number = np.arange(counts.sum()) - np.repeat(starts(counts), counts)
        pieces = np.minimum(np.repeat(sizes, counts) - number * _TRAINING_WORDS, _TRAINING_WORDS)
        before, opening = _shifted(codes), _marked(len(codes), starts(pieces))
        state = np.zeros((_LANES, _HIDDEN), np.float32)
        for places, valid in windows(pieces, _LANES):
            slope, state = gradients(self.weights, before[places], opening[places], codes[places], valid, state[: places.shape[1]])
            self._step(_packed(slope))

    def _step(self, slope: np.ndarray) -> None:
        self._count += 1
        self._mean += 0.1 * (slope - self._mean)
        self._square += 0.01 * (slope * slope - self._square)
        pace = self._pace / (1 - 0.9**self._count)
        self._values -= pace * self._mean / (np.sqrt(self._square / (1 - 0.99**self._count)) + 1e-6)
