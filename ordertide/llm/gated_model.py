"""Scoring documents with a gated recurrent language model.

A word's probability has two factors: its class given all words before, and
the word given its class.  The classes of frequent words are small groups, and
the recurrent state predicts the word within them too; a larger vocabulary gets
more groups.  All other words fall into classes by their endings, where the
word's own count decides.  So every word has a probability, and the vocabulary
is never cut.

Word counts cover all training documents and stay distributed.  The counts of
the most frequent words, a table of fixed size, travel with the tasks; rarer
words are looked up by a join.  The network is trained on all training
documents: tasks run truncated backpropagation on their share, and after each
round their weights are averaged.  A document is scored as a whole, with the
state carried from window to window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.llm.texts import mix, slices, words
from ordertide.session import checkpoint_root

#: Classes of rare words, by ending; words per group of frequent words, and groups at least.
ENDINGS = 32
GROUP_WORDS = 64
LEAST_GROUPS = 16
STATE = 16
#: Steps that gradients reach back, and sequences that train side by side.
WINDOW = 16
LANES = 512
#: Passes over disjoint parts of the training documents, each followed by averaging.
ROUNDS = 4
RATE = 0.02
#: Words whose counts travel with the tasks, at most.
TABLE_WORDS = 1 << 20
#: Words that are scored together.
SCORED_AT_ONCE = 1 << 22

_HASH_BITS = np.uint64(58)
_END = np.int64(ENDINGS - 1) << np.int64(58) | np.int64(1)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key per word, with one end key behind each text, and each text's first key.

    The top bits hold the class of the word's last two bytes, the rest a hash.
    """
    found = words(texts)
    h = found.hashes() >> np.uint64(6)
    last = found.data[found.end - 1].astype(np.uint64)
    before = found.data[np.maximum(found.end - 2, found.start)].astype(np.uint64)
    ending = mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)
    keys = (h | ending << _HASH_BITS).view(np.int64)
    return np.insert(keys, found.first[1:], _END), found.first + np.arange(len(found.first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=16 << 20):
        word, n = np.unique(word_keys(part.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word, "n": n})


def group_count(distinct: int) -> int:
    """Groups of words that the network tells apart: they grow with the cube root of the vocabulary."""
    return max(LEAST_GROUPS, round(distinct ** (1 / 3) / 2))


@dataclass
class WordTable:
    """Counts of the frequent words, and totals over all words per class."""

    word: np.ndarray    # sorted keys
    count: np.ndarray
    symbol: np.ndarray  # network symbol: a frequent word's place, or its class behind those
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    @property
    def groups(self) -> int:
        return group_count(self.distinct)

    def grouped(self) -> WordTable:
        """The same table with the words of the groups only: all that training needs."""
        own = self.symbol >= 0
        return replace(self, word=self.word[own], count=self.count[own], symbol=self.symbol[own])

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """Network symbol per key, for a table of grouped words."""
        ending = self.groups * GROUP_WORDS + (keys >> np.int64(58))
        if not len(self.word):
            return ending
        at = np.minimum(np.searchsorted(self.word, keys), len(self.word) - 1)
        return np.where(self.word[at] == keys, self.symbol[at], ending)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network symbol and count per key; the count is -1 if the table lacks the word."""
        frequent = self.groups * GROUP_WORDS
        if not len(self.word):
            return frequent + (keys >> np.int64(58)), np.full(len(keys), -1)
        distinct, which = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.word, distinct), len(self.word) - 1)
        here = self.word[at] == distinct
        symbol = np.where(here & (self.symbol[at] >= 0), self.symbol[at],
                          frequent + (distinct >> np.int64(58)))
        return symbol[which], np.where(here, self.count[at], -1)[which]


def _word_table(counts: DataFrame) -> tuple[WordTable, int]:
    """The table of frequent words, and the count from which on it holds all words."""
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    whole = sizes[sizes.words.cumsum() <= TABLE_WORDS]
    least = int(whole.n.min()) if len(whole) else int(sizes.n.max()) + 1 if len(sizes) else 1
    top = counts.where(F.col("n") >= least).toArrow()
    word, n = (top.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(word)
    word, n = word[order], n[order]
    totals = (counts.groupBy(F.shiftrightunsigned("word", 58).alias("ending"))
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas())
    symbol = np.full(len(word), -1)
    frequent = np.lexsort((word, -n))[:group_count(int(totals.words.sum())) * GROUP_WORDS]
    symbol[frequent] = np.arange(len(frequent))
    # Rare classes hold what the groups do not.
    class_tokens, class_distinct = np.zeros((2, ENDINGS))
    class_tokens[totals.ending], class_distinct[totals.ending] = totals.n, totals.words
    ending = word[frequent] >> np.int64(58)
    class_tokens -= np.bincount(ending, n[frequent], minlength=ENDINGS)
    class_distinct -= np.bincount(ending, minlength=ENDINGS)
    return WordTable(word, n, symbol, int(totals.n.sum()), int(totals.words.sum()), class_tokens, class_distinct), least


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedNetwork:
    """A gated recurrent unit with a class-factored softmax, in NumPy."""

    def __init__(self, end: int, weights: np.ndarray | None = None, seed: int = 7, groups: int = LEAST_GROUPS):
        self.end = end  # the symbol that ends every text
        self.groups, self.symbols = groups, groups * GROUP_WORDS + ENDINGS
        self.shapes = {
            "embed": (self.symbols, STATE), "enter": (STATE, 3 * STATE), "bias": (3 * STATE,),
            "recur": (STATE, 3 * STATE), "classes": (STATE, groups + ENDINGS), "class_bias": (groups + ENDINGS,),
            "group": (groups, STATE, GROUP_WORDS), "group_bias": (groups, GROUP_WORDS)}
        sizes = [int(np.prod(s)) for s in self.shapes.values()]
        if weights is None:
            rng = np.random.default_rng(seed)
            weights = np.concatenate([rng.normal(0, 0.0 if "bias" in name else 0.25, size)
                                      for name, size in zip(self.shapes, sizes)])
        self.weights = np.array(weights, np.float32)
        self.parts = dict(zip(self.shapes, (w.reshape(s) for w, s in zip(
            np.split(self.weights, np.cumsum(sizes)[:-1]), self.shapes.values()))))

    def entries(self) -> np.ndarray:
        """What each symbol adds to the gates."""
        return self.parts["embed"] @ self.parts["enter"] + self.parts["bias"]

    def advance(self, symbols: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: list | None = None,
                entries: np.ndarray | None = None) -> np.ndarray:
        """States after each step of ``symbols`` (steps x lanes); ``fresh`` marks where a text begins."""
        p = self.parts
        enter = (self.entries() if entries is None else entries)[symbols]
        out = np.empty((*symbols.shape, STATE), np.float32)
        for t in range(len(symbols)):
            if fresh[t].any():
                state = np.where(fresh[t][:, None], np.float32(0), state)
            recur = state @ p["recur"]
            gates = _sigmoid(enter[t, :, :2 * STATE] + recur[:, :2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(enter[t, :, 2 * STATE:] + reset * recur[:, 2 * STATE:])
            if keep is not None:
                keep.append((state, update, reset, new, recur[:, 2 * STATE:]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def log_chance(self, states: np.ndarray, target: np.ndarray, learn: dict | None = None) -> np.ndarray:
        """Natural log-probability of each target's class, and of the word within a group."""
        p, groups = self.parts, self.groups
        rare = target >= groups * GROUP_WORDS
        group = np.where(rare, 0, target // GROUP_WORDS)
        chosen = np.where(rare, target - groups * GROUP_WORDS + groups, group)
        row = np.arange(len(target))
        raw = states @ p["classes"]
        raw += p["class_bias"]
        out = raw[row, chosen]
        np.exp(raw, out=raw)
        whole = raw @ np.ones(raw.shape[1], np.float32)
        out -= np.log(whole)
        if learn is not None:
            raw /= whole[:, None]
            raw[row, chosen] -= 1
            learn["classes"], learn["class_bias"] = states.T @ raw, raw.sum(0)
            learn["states"] = raw @ p["classes"].T
            learn["group"], learn["group_bias"] = (np.zeros_like(p[k]) for k in ("group", "group_bias"))
        order = np.flatnonzero(~rare)
        order = order[np.argsort(group[order], kind="stable")]
        border = np.searchsorted(group[order], np.arange(groups + 1))
        for g in np.flatnonzero(np.diff(border)):
            at = order[border[g]:border[g + 1]]
            own, word, line = states[at], target[at] % GROUP_WORDS, np.arange(len(at))
            raw = own @ p["group"][g] + p["group_bias"][g]
            inner = raw[line, word]
            np.exp(raw, out=raw)
            whole = raw @ np.ones(GROUP_WORDS, np.float32)
            out[at] += inner - np.log(whole)
            if learn is not None:
                raw /= whole[:, None]
                raw[line, word] -= 1
                learn["group"][g], learn["group_bias"][g] = own.T @ raw, raw.sum(0)
                learn["states"][at] += raw @ p["group"][g].T
        return out

    def gradient(self, symbols: np.ndarray, fresh: np.ndarray, target: np.ndarray,
                 state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean gradient of one window, and the state behind it."""
        p, kept, grad = self.parts, [], {}
        states = self.advance(symbols, fresh, state, kept)
        self.log_chance(states.reshape(-1, STATE), target.ravel(), grad)
        outer = grad.pop("states").reshape(states.shape)
        back = np.zeros_like(state)
        entered, recurred = np.empty((2, *symbols.shape, 3 * STATE), np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            before, update, reset, new, recur = kept[t]
            back = back + outer[t]
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (before - new) * update * (1 - update)
            d_reset = d_new * recur * reset * (1 - reset)
            entered[t] = np.concatenate([d_update, d_reset, d_new], 1)
            recurred[t] = np.concatenate([d_update, d_reset, d_new * reset], 1)
            back = back * update + recurred[t] @ p["recur"].T
            if fresh[t].any():
                back = np.where(fresh[t][:, None], np.float32(0), back)
        grad["recur"] = np.concatenate([k[0] for k in kept]).T @ recurred.reshape(-1, 3 * STATE)
        flat = symbols.ravel()
        order = np.argsort(flat, kind="stable")
        seen, first = np.unique(flat[order], return_index=True)
        by_symbol = np.zeros((self.symbols, 3 * STATE), np.float32)
        by_symbol[seen] = np.add.reduceat(entered.reshape(-1, 3 * STATE)[order], first)
        grad["embed"], grad["enter"] = by_symbol @ p["enter"].T, p["embed"].T @ by_symbol
        grad["bias"] = by_symbol.sum(0)
        return np.concatenate([grad[k].ravel() for k in self.shapes]) / target.size, states[-1]

    def learn(self, stream: np.ndarray, rate: float = RATE) -> None:
        """One pass of truncated backpropagation over texts that lie one after another.

        The stream is cut into lanes that advance together; the state runs on
        from window to window within a lane.
        """
        lanes = int(np.clip(len(stream) // (16 * WINDOW), 1, LANES))  # short streams still make many steps
        steps = -(-len(stream) // lanes)
        target = np.resize(stream, lanes * steps).reshape(lanes, steps).T
        symbols = np.vstack([np.full(lanes, self.end), target[:-1]])
        fresh = symbols == self.end
        state = np.zeros((lanes, STATE), np.float32)
        mean, square = np.zeros((2, len(self.weights)), np.float32)
        for step, t in enumerate(range(0, steps, WINDOW), 1):
            grad, state = self.gradient(symbols[t:t + WINDOW], fresh[t:t + WINDOW], target[t:t + WINDOW], state)
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def score(self, stream: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole text in a stream."""
        size = np.diff(first)
        total = np.zeros(len(size))
        if not len(size):
            return total
        # Texts fill lanes, the longest first, so that lanes end at about the same step.
        count = int(np.clip(size.sum() // size.max(), 1, LANES))
        heap = [(0, k) for k in range(count)]
        lanes: list[list[int]] = [[] for _ in range(count)]
        for i in np.argsort(-size, kind="stable"):
            length, k = heapq.heappop(heap)
            lanes[k].append(i)
            heapq.heappush(heap, (length + int(size[i]), k))
        lanes = [lane for _, lane in sorted(((size[lane].sum(), lane) for lane in lanes if lane), reverse=True)]
        length = np.array([size[lane].sum() for lane in lanes])
        steps = int(length[0])
        target = np.zeros((len(lanes), steps), np.int32)
        text = np.zeros((len(lanes), steps), np.int32)
        for k, lane in enumerate(lanes):
            target[k, :length[k]] = np.concatenate([stream[first[i]:first[i + 1]] for i in lane])
            text[k, :length[k]] = np.repeat(lane, size[lane])
        target, text = np.ascontiguousarray(target.T), np.ascontiguousarray(text.T)
        state, entries = np.zeros((len(lanes), STATE), np.float32), self.entries()
        previous = np.full((1, len(lanes)), self.end)
        held: list[tuple[np.ndarray, ...]] = []
        for t in range(0, steps, WINDOW):
            busy = int(np.searchsorted(-length, -t))  # lanes that are longer than t
            now = target[t:t + WINDOW, :busy]
            symbols = np.vstack([previous[:, :busy], now[:-1]])
            states = self.advance(symbols, symbols == self.end, state[:busy], entries=entries)
            live = (np.arange(t, t + len(now))[:, None] < length[:busy]).ravel()
            held.append((states.reshape(-1, STATE)[live], now.ravel()[live], text[t:t + WINDOW, :busy].ravel()[live]))
            state, previous = states[-1], now[-1:]
            if t + WINDOW >= steps or sum(len(h[1]) for h in held) > 1 << 15:
                states, now, owner = (np.concatenate(x) for x in zip(*held))
                total += np.bincount(owner, self.log_chance(states, now), minlength=len(size))
                held.clear()
        return total


@dataclass
class LanguageModel:
    """The network with the word counts it builds on."""

    network: GatedNetwork
    table: WordTable
    counts: DataFrame  # word, n: all words
    least: int         # the table holds every word counted at least this often


def _average(trained: DataFrame) -> np.ndarray:
    """Mean of the tasks' weights by the words they learned from; sums run in tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.float64(0), 0
        for batch in batches:
            for weights, n in zip(batch.column("weights"), batch.column("tokens").to_pylist()):
                total = total + np.frombuffer(weights.as_buffer(), np.float64)
                tokens += n
        if tokens:
            yield pa.RecordBatch.from_pydict({"weights": [total.tobytes()], "tokens": [tokens]})

    sums = trained.repartition(16).mapInArrow(add, trained.schema).collect()
    return sum(np.frombuffer(r.weights) for r in sums) / sum(r.tokens for r in sums) if sums else None


def learn_model(documents: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from the texts of all ``documents``; NULL counts as an empty text."""
    checkpoint_root(documents.sparkSession)
    counts = (documents.select("text").mapInArrow(_count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    table, least = _word_table(counts)
    grouped = table.grouped()
    end = int(grouped.symbols(np.array([_END]))[0])
    network = GatedNetwork(end, groups=table.groups)
    for turn in range(rounds):
        weights = network.weights

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, tokens = GatedNetwork(end, weights, groups=grouped.groups), 0
            for stream in _streams(batches, lambda part: grouped.symbols(word_keys(part.column("text"))[0])):
                own.learn(stream)
                tokens += len(stream)
            if tokens:
                yield pa.RecordBatch.from_pydict({
                    "weights": [(own.weights.astype(np.float64) * tokens).tobytes()], "tokens": [tokens]})

        share = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        mean = _average(share.mapInArrow(train, "weights binary, tokens long"))
        if mean is not None:
            network = GatedNetwork(end, mean, groups=table.groups)
    return LanguageModel(network, table, counts, least)


def _streams(batches: Iterator[pa.RecordBatch], convert) -> Iterator[np.ndarray]:
    held: list[np.ndarray] = []
    for part in slices(batches):
        held.append(convert(part))
        if sum(map(len, held)) > SCORED_AT_ONCE:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every whole text.

    Returns one row per input row: ``doc_id``; ``n_tokens``, its words and one
    end; ``n_known``, those seen in training; ``train_tokens``; ``base_score``,
    the sum over its tokens by their own frequency alone; and ``score``, by the
    recurrent model.  A NULL or blank text consists of its end.
    """
    table, network = model.table, model.network
    whole = table.tokens + 0.5 * (table.distinct + 1)
    in_class = np.log10(table.class_tokens + 0.5 * (table.class_distinct + 1))
    frequent = table.groups * GROUP_WORDS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def scored() -> pa.RecordBatch:
            ids, symbols, firsts, base, own, known = zip(*held)
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for f in firsts]))])
            chance = network.score(np.concatenate(symbols), first) / np.log(10)
            size = np.diff(first)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.concat_arrays(ids), "n_tokens": size, "n_known": np.concatenate(known),
                "base_score": np.concatenate(base) - size * np.log10(whole), "score": chance + np.concatenate(own)})

        for part in slices(batches):
            keys, first = word_keys(part.column("text"))
            symbol, count = table.look_up(keys)
            weight = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
            rare = symbol >= frequent
            own = np.where(rare, weight - in_class[np.where(rare, symbol - frequent, 0)], 0)
            held.append((part.column("doc_id"), symbol.astype(np.int32), first, np.add.reduceat(weight, first[:-1]),
                         np.add.reduceat(own, first[:-1]), np.add.reduceat((count > 0).astype(np.int64), first[:-1])))
            if sum(len(h[1]) for h in held) > SCORED_AT_ONCE:
                yield scored()
                held.clear()
        if held:
            yield scored()

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, first = word_keys(part.column("text"))
            missing = np.flatnonzero(table.look_up(keys)[1] < 0)
            text = np.searchsorted(first, missing, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "word": keys[missing], "doc_id": part.column("doc_id").take(pa.array(text))})

    texts = documents.select("doc_id", "text")
    rare = (texts.mapInArrow(rest, "word long, doc_id long")
            .join(model.counts.where(F.col("n") < model.least), "word", "left").groupBy("doc_id")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"), F.count("n").alias("rare_known")))
    # Rows that repeat an id were summed together above.
    copies = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    more = F.coalesce(F.col("rare") / copies, F.lit(0.0))
    return (texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .join(rare, "doc_id", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce((F.col("rare_known") / copies).cast("long"), F.lit(0))).alias("n_known"),
                    F.lit(table.tokens).cast("long").alias("train_tokens"),
                    (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score")))


def held_out() -> Column:
    """Documents never learned from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from the four fifths that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = score_documents(documents, learn_model(documents.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
