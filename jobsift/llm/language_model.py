"""Language-model scores from a hierarchical Pitman-Yor model.

Words are customers who sit down at tables in restaurants. Each word has a restaurant
for the words that follow it, and all of these share a parent over the whole vocabulary:
opening a table sends one customer to the parent. A word's probability after another
mixes the customers of this pair with what the parent expects. Seats are drawn by Gibbs
sampling, one sweep after another, and the table counts of the later sweeps are averaged.

All pairs of neighbouring words are counted, and pairs and words stay in tables. Given
the parent and the tables of each restaurant, pairs are seated independently, so a
restaurant with very many customers is spread over all tasks. A pair seen once always has
one table. Such pairs follow from the counts of their words and are kept only if a text
outside the training needs them. Words that are in no repeated pair never change their seats
either, so the sweeps know them only by how many words have each count. State of the most
frequent words and pairs travels with the tasks, and the others, none of which is frequent, are
looked up by joins. A Bloom filter of fixed size first sorts out pairs that no table holds.

Words are split at ASCII white space, with A-Z in lower case, and each text ends with one
end token, which also stands before its first word. A NULL text counts as empty and has
the end token alone. Repeated rows are scored alike, other columns are ignored, and an
empty table gives no rows. Without any training text all words are equally unlikely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.shingles import mix
from jobsift.llm.stored import stored

COMMON_WORDS = 1 << 18
COMMON_PAIRS = 1 << 20
BURN_IN, SAMPLES = 4, 6
STRENGTH = 1.0
FLUSH_WORDS = 300_000
FLUSH_TOKENS = 2_000_000
SINGLE_STEPS = 32
FILTER_BITS = 27


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


END = word_id(b"")


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for all words of the texts and the end tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            ids = pa.array(map(word_id, counts), pa.int64())
            return pa.RecordBatch.from_arrays([ids, pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py()))
                counts[b""] += 1
                if len(counts) > FLUSH_WORDS:
                    yield flush()
                    counts = Counter()
        yield flush()

    return (docs.select("text").mapInArrow(run, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float,
         draw: Callable[[int], np.ndarray] | None = None) -> np.ndarray:
    """How many tables the customers of each dish open.

    The next customer of a dish with n customers at t tables opens another one with
    probability pull / (pull + n - discount * t). The first customers are seated one
    by one. After that whole doublings are seated at once, with the expected number of
    new tables, rounded at random. ``draw`` gives uniform numbers for each step; without it
    nothing is rounded, which gives the number of tables to expect.
    """
    def opened(expected: np.ndarray, step: int) -> np.ndarray:
        return expected if draw is None else np.floor(expected + draw(step))

    tables = (customers > 0).astype(np.float64)
    for n in range(1, int(min(SINGLE_STEPS, customers.max(initial=0)))):
        tables += np.where(customers > n, opened(pull / (pull + n - discount * tables), n), 0)
    done, step = np.full(len(customers), float(SINGLE_STEPS)), SINGLE_STEPS
    while (more := customers > done).any():
        until = np.minimum(customers, 2 * done)
        taken = np.maximum(done - discount * tables, 1e-9)
        grown = pull * np.log1p(np.maximum(until - done, 0) / (taken + pull))
        tables += np.where(more, opened(grown, step), 0)
        done, step = until * 1.0 + (until <= done), step + 1
    return np.minimum(tables, customers)


def discount_of(n1: float, n2: float) -> float:
    """The usual estimate of a discount from how many counts are one and two."""
    return float(np.clip(n1 / max(1.0, n1 + 2 * n2), 0.05, 0.95))


@dataclass
class Vocabulary:
    """The training counts: totals, and the most frequent words in order of frequency.

    A listed word is known by its place, any other by its hash. Place 0 is the end token.
    """
    tokens: int
    types: int
    ids: np.ndarray
    counts: np.ndarray

    def codes(self) -> dict[bytes, int]:
        """A mapping from word to place or hash."""
        by_id = {int(w): i for i, w in enumerate(self.ids)}

        class Codes(dict):
            def __missing__(self, word: bytes) -> int:
                if len(self) > FLUSH_WORDS:
                    self.clear()
                value = word_id(word)
                code = self[word] = by_id.get(value, value)
                return code

        return Codes()

    def listed(self, code: Column | np.ndarray) -> Column | np.ndarray:
        return (code >= 0) & (code < len(self.ids))


def most_frequent(counts: DataFrame, room: int) -> tuple[Column, int, int]:
    """(condition for the highest levels of counts that fit the room, all rows, their sum)."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("types"), F.sum("n").alias("tokens")).orderBy(F.desc("level")).collect()
    lowest = 1 << 20
    for r in levels:
        room -= r.types
        if room < 0:
            break
        lowest = r.level
    return level >= lowest, sum(r.types for r in levels), sum(r.tokens for r in levels)


def vocabulary(counts: DataFrame) -> Vocabulary:
    frequent, types, tokens = most_frequent(counts, COMMON_WORDS)
    common = counts.where(frequent | (F.col("word") == END)).toArrow().to_pandas()
    common = common.assign(end=common.word == END).sort_values(
        ["end", "n", "word"], ascending=[False, False, True])
    return Vocabulary(tokens, types, common.word.to_numpy(), common.n.to_numpy())


def neighbours(text: str | None, codes: dict[bytes, int]) -> np.ndarray:
    """The codes of a text between two end tokens: each word follows the one before it."""
    found = words(text)
    return np.fromiter(map(codes.__getitem__, [b"", *found, b""]), np.int64, len(found) + 2)


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.astype(np.uint64)) + word.astype(np.uint64))


def count_pairs(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(context, word, n) of the pairs seen twice in training, or once there and once outside.

    ``docs`` has the columns text and known, which says whether a text is for training.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocab)

    def counted(texts: list[np.ndarray], known: list[bool]) -> pa.RecordBatch:
        context = np.concatenate([t[:-1] for t in texts])
        word = np.concatenate([t[1:] for t in texts])
        training = np.repeat(known, [len(t) - 1 for t in texts]).astype(np.int64)
        keys = pair_keys(context, word)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(training[order], first)
        others = np.diff(np.append(first, len(keys))) - n
        at = order[first]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (context[at], word[at], n, others)],
                                          names=["context", "word", "n", "others"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, texts, known, held = sent.value.codes(), [], [], 0
        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
                texts.append(neighbours(text.as_py(), codes))
                known.append(training)
                held += len(texts[-1])
                if held > FLUSH_TOKENS:
                    yield counted(texts, known)
                    texts, known, held = [], [], 0
        if texts:
            yield counted(texts, known)

    return (docs.select("text", "known")
            .mapInArrow(run, "context long, word long, n long, others long")
            .groupBy("context", "word").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))
            .where("n > 1 OR n = 1 AND others > 0").select("context", "word", "n"))


def split_by_ends(vocab: Vocabulary) -> list[tuple[tuple[bool, bool], Column]]:
    """Whether context and word are listed, in all four ways, each with its condition."""
    return [(ends, (vocab.listed(F.col("context")) == ends[0]) & (vocab.listed(F.col("word")) == ends[1]))
            for ends in product((True, False), repeat=2)]


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def by_ends(pairs: DataFrame, vocab: Vocabulary, contexts: DataFrame, followers: DataFrame,
            seats: DataFrame | None = None) -> DataFrame:
    """Add to each pair the columns of its context and of its word, and its seats if given.

    Listed words are broadcast. Only pairs with other words are shuffled to find these.
    """
    found = []
    for ends, chosen in split_by_ends(vocab):
        part = pairs.where(chosen)
        if seats is not None:
            part = part.join(seats.where(chosen), ["context", "word"], "left")
        for name, table, listed in zip(("context", "word"), (contexts, followers), ends):
            table = table.where(vocab.listed(F.col(name)) == listed)
            part = part.join(F.broadcast(table) if listed else table, name, "left")
        found.append(part)
    return union(found)


def seat_by_key(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray,
                sweep: int) -> np.ndarray:
    """Seat with random numbers from keys, so every attempt of a task draws the same ones."""
    tables = np.zeros(len(customers))
    for low, high in ((0, 3), (3, 9), (9, np.inf)):  # few customers need few steps
        some = np.flatnonzero((customers > low) & (customers <= high))
        own = keys[some] + np.uint64(1000003 * sweep)
        tables[some] = seat(customers[some], pull[some], discount,
                            lambda step, own=own: mix(own + np.uint64(step)) / 2.0**64)
    return tables


@dataclass
class State:
    """What the pairs need to know of their words, for one or more sweeps.

    ``opened``, the tables in a word's restaurant, and ``parent``, its probability in the
    parent, have a row for each sweep and a column for each listed word. ``others`` has the same as
    arrays, (word, opened, parent), for the other words in repeated pairs.
    """
    opened: np.ndarray
    parent: np.ndarray
    others: DataFrame


def seat_pairs(pairs: DataFrame, vocab: Vocabulary, state: State, discount: float, sweep: int,
               add_up: bool) -> DataFrame:
    """Seat the customers of each pair in one or more sweeps, the first being ``sweep``.

    The result is (context, word, n, tables) with the mean number of tables or, to add up,
    (word, opened, sent): the tables at the pairs' contexts and at their words.
    """
    contexts = state.others.select(F.col("word").alias("context"), "opened")
    followers = state.others.select("word", "parent")
    # Empty, not NULL: writing batches of NULL arrays takes time that grows with their square.
    parts, none = [], F.array().cast("array<double>")
    for ends, chosen in split_by_ends(vocab):
        part = pairs.where(chosen).select("context", "word", "n")
        part = part.withColumn("opened", none) if ends[0] else part.join(contexts, "context")
        part = part.withColumn("parent", none) if ends[1] else part.join(followers, "word")
        parts.append(part.select("context", "word", "n", "opened", "parent"))
    sent = pairs.sparkSession.sparkContext.broadcast((state.opened, state.parent))
    size = len(vocab.ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed_state, sums = sent.value, np.zeros((2, size))
        for batch in batches:
            context, word, n = (c.to_numpy() for c in batch.columns[:3])
            listed = [(end >= 0) & (end < size) for end in (context, word)]
            values = []
            for end, own, known, column in zip((context, word), listed, listed_state, batch.columns[3:]):
                value = np.empty((len(n), len(known)))
                value[own] = known[:, end[own]].T
                value[~own] = column.flatten().to_numpy().reshape(-1, len(known))
                values.append(value)
            keys, tables = pair_keys(context, word), np.zeros(len(n))
            for k in range(len(listed_state[0])):
                pull = (STRENGTH + discount * values[0][:, k]) * values[1][:, k]
                tables += seat_by_key(n, pull, discount, keys, sweep + k) / len(listed_state[0])
            if not add_up:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)],
                                                 names=["context", "word", "n", "tables"])
                continue
            for k, (end, own) in enumerate(zip((context, word), listed)):
                sums[k] += np.bincount(end[own], tables[own], size)
                ends = [np.zeros((~own).sum()), np.zeros((~own).sum())]
                ends[k] = tables[~own]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (end[~own], *ends)], names=SUMS)
        if add_up:
            some = np.flatnonzero(sums.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some, *sums[:, some])], names=SUMS)

    return union(parts).mapInArrow(run, "word long, opened double, sent double" if add_up
                                   else "context long, word long, n long, tables double")


SUMS = ["word", "opened", "sent"]


def count_ends(pairs: DataFrame) -> DataFrame:
    """(word, led, leads, followed, follows): customers and pairs in which a word comes first, or second."""
    none = F.lit(0).cast("long")
    ends = F.array(F.struct(F.col("context").alias("word"), F.col("n").alias("led"), (none + 1).alias("leads"),
                            none.alias("followed"), none.alias("follows")),
                   F.struct("word", none.alias("led"), none.alias("leads"),
                            F.col("n").alias("followed"), (none + 1).alias("follows")))
    return (pairs.select(F.explode(ends).alias("end")).select("end.*").groupBy("word")
            .agg(*[F.sum(c).alias(c) for c in ("led", "leads", "followed", "follows")]))


@dataclass
class Model:
    """Seats of the pairs, (context, word, n, tables), and the state of all words.

    ``words`` has (word, n, opened, parent): how often a word occurs, the tables in its
    restaurant, and its probability in the parent, which is ``unseen`` for a new word. The
    arrays hold the same for listed words.
    """
    seats: DataFrame
    words: DataFrame
    opened: np.ndarray
    parent: np.ndarray
    discount: float
    unseen: float

    def chance(self) -> Column:
        """The probability of a word from the columns n, tables, size, opened and parent."""
        own = F.col("n") - self.discount * F.col("tables")
        rest = (STRENGTH + self.discount * F.col("opened")) * F.col("parent")
        return (own + rest) / (STRENGTH + F.col("size"))


def fit(counts: DataFrame, pairs: DataFrame, vocab: Vocabulary) -> Model:
    """Seat all pairs, sweep after sweep; ``counts`` has the (word, n) of all words."""
    spark, size = pairs.sparkSession, len(vocab.ids)
    several = pairs.where("n > 1")
    r = several.agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 2).alias("n2")).first()
    d = discount_of(vocab.tokens - (r.n or 0), r.n2)
    listed = vocab.listed(F.col("word"))
    # Each word has as many neighbours on either side as it has places in the texts.
    ends = stored(counts.join(count_ends(several), "word", "left")
                  .withColumn("moves", listed | F.col("leads").isNotNull())
                  .fillna(0, ["led", "leads", "followed", "follows"]), "lm-ends")
    moving = ends.where("moves")
    still = ends.where("NOT moves").groupBy("n").agg(F.count("*").alias("words")).toArrow()
    still_n, still_words = (still[c].to_numpy().astype(np.float64) for c in ("n", "words"))

    def sums(opened: str, sent: str) -> DataFrame:
        return moving.select("word", F.expr(opened).cast("double").alias("opened"),
                             F.expr(sent).cast("double").alias("sent"))

    alone = sums("n - led", "n - followed")
    first = sums("n - led + leads", "n - followed + follows")
    r = first.agg(F.count_if(F.col("sent") == 1).alias("n1"),
                  F.count_if(F.col("sent") == 2).alias("n2")).first()
    top_d = discount_of(*(r[i] + still_words[still_n == i + 1].sum() for i in range(2)))
    top = float(vocab.types)

    def parents(sums: DataFrame, sweep: int) -> tuple[State, np.ndarray, float]:
        """The state after a sweep, the parent of words that don't move, by count, and of a new word."""
        nonlocal top
        pull = (STRENGTH + top_d * top) / (vocab.types + 1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, sent = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                tables = seat_by_key(sent, np.full(len(sent), pull), top_d,
                                     mix(word.astype(np.uint64)), sweep)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)],
                                                 names=["word", "opened", "sent", "top"])

        state = stored(sums.mapInArrow(run, "word long, opened double, sent double, top double"),
                       "lm-words")
        r = state.agg(F.sum("sent").alias("sent"), F.sum("top").alias("top")).first()
        still_top = seat(still_n, np.full(len(still_n), pull), top_d)
        top = (r.top or 0.0) + float(still_words @ still_top)
        total = STRENGTH + (r.sent or 0.0) + float(still_words @ still_n)
        unseen = (STRENGTH + top_d * top) / (vocab.types + 1) / total
        parent = (F.col("sent") - top_d * F.col("top")) / total + unseen
        known = state.where(listed).select("word", "opened", parent.alias("parent")).toArrow()
        arrays = np.zeros((2, 1, size))
        arrays[:, 0, known["word"].to_numpy()] = known["opened"].to_numpy(), known["parent"].to_numpy()
        others = state.where(~listed).select("word", F.array("opened").alias("opened"),
                                             F.array(parent).alias("parent"))
        return State(*arrays, others), (still_n - top_d * still_top) / total + unseen, unseen

    states = [parents(first, 0)]
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        tables = seat_pairs(several, vocab, states[-1][0], d, sweep, add_up=True)
        states.append(parents(alone.unionByName(tables).groupBy("word").agg(
            F.sum("opened").alias("opened"), F.sum("sent").alias("sent")), sweep))

    # The sampled sweeps once more, all at a time, for the mean seats of each pair.
    kept = [state for state, _, _ in states[BURN_IN:]]
    others = union([state.others.select("word", F.struct(
        F.lit(k).alias("k"), F.get("opened", 0).alias("opened"), F.get("parent", 0).alias("parent")).alias("s"))
        for k, state in enumerate(kept)])
    others = stored(others.groupBy("word").agg(F.sort_array(F.collect_list("s")).alias("s"))
                    .select("word", "s.opened", "s.parent"), "lm-samples")
    opened, parent = (np.concatenate([getattr(state, c) for state in kept]) for c in ("opened", "parent"))
    before = State(opened[:-1], parent[:-1], others.select(
        "word", *(F.slice(c, 1, SAMPLES).alias(c) for c in ("opened", "parent"))))
    once = pairs.where("n = 1").select("context", "word", "n", F.lit(1.0).alias("tables"))
    seats = stored(seat_pairs(several, vocab, before, d, BURN_IN + 1, add_up=False).unionByName(once),
                   "lm-seats")

    def mean(name: str) -> Column:
        later = F.slice(name, 2, SAMPLES)
        return (F.aggregate(later, F.lit(0.0), lambda a, x: a + x) / SAMPLES).alias(name)

    opened, parent = opened[1:].mean(axis=0), parent[1:].mean(axis=0)
    means = spark.createDataFrame(pa.table({"word": np.arange(size), "opened": opened, "parent": parent}))
    by_count = spark.createDataFrame(pa.table({
        "n": still_n.astype(np.int64), "still": np.mean([s for _, s, _ in states[BURN_IN + 1:]], axis=0)}))
    # Words that don't move open a table for each place in the texts.
    words = stored(ends.select("word", "n")
                   .join(means.unionByName(others.select("word", mean("opened"), mean("parent"))), "word", "left")
                   .join(F.broadcast(by_count), "n", "left")
                   .select("word", "n", F.coalesce("opened", F.col("n").cast("double")).alias("opened"),
                           F.coalesce("parent", "still").alias("parent")), "lm-model")
    return Model(seats, words, opened, parent, d, sum(u for _, _, u in states[BURN_IN + 1:]) / SAMPLES)


def filter_places(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each pair."""
    keys, last = pair_keys(context, word), np.uint64((1 << FILTER_BITS) - 1)
    return keys & last, keys >> np.uint64(32) & last


def pair_filter(seats: DataFrame) -> np.ndarray:
    """A Bloom filter of all pairs with seats, as bytes. Its size is fixed; more pairs fill it more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.concatenate(filter_places(*(c.to_numpy() for c in batch.columns)))
            bits = np.left_shift(np.uint64(1), places & np.uint64(63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int32)), pa.array(bits)],
                                             names=["at", "bits"])

    rows = (seats.select("context", "word").mapInArrow(run, "at int, bits long")
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    found = np.zeros(1 << FILTER_BITS - 6, np.int64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def may_have_seats(found: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    one, two = (found[p >> np.uint64(6)] >> (p & np.uint64(63)) for p in filter_places(context, word))
    return (one & two & np.uint64(1)).astype(bool)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all texts with a model of those for which ``training``, a condition on doc_id, holds.

    (doc_id, n_tokens, n_known, train_tokens, base_score, score): ``base_score`` is the
    add-one unigram score and ``score`` the model's log10 probability of the text.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("known"))
    hashed = stored(count_words(texts.where("known")), "lm-counts")
    vocab = vocabulary(hashed)
    places = spark.createDataFrame(pa.table({"word": vocab.ids, "place": np.arange(len(vocab.ids))}))
    counts = hashed.join(F.broadcast(places), "word", "left").select(
        F.coalesce("place", "word").alias("word"), "n")
    model = fit(counts, stored(count_pairs(texts, vocab), "lm-pairs"), vocab)

    size = len(vocab.ids)
    inner = model.seats.where(vocab.listed(F.col("context")) & vocab.listed(F.col("word")))
    common = inner.where(most_frequent(inner, COMMON_PAIRS)[0])
    common = by_ends(common, vocab, model.words.select(
        F.col("word").alias("context"), F.col("n").alias("size"), "opened"),
        model.words.select("word", "parent"))
    common = common.select((F.col("context") * size + F.col("word")).alias("pair"),
                           F.log10(model.chance()).alias("chance")).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast((vocab, np.append(common["pair"].to_numpy(), -1),
                                         np.append(common["chance"].to_numpy(), 0),
                                         pair_filter(model.seats),
                                         STRENGTH + model.discount * model.opened, model.parent))
    alone = 1 - model.discount  # what a pair that occurs once has of its own
    floor = float(np.log10(vocab.tokens + vocab.types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, pairs, chances, seated, pull, parent = sent.value
        codes, row = vocab.codes(), TaskContext.get().partitionId() << 40
        plain = np.log10(vocab.counts + 1.0)
        for batch in batches:
            rows = []
            for doc_id, text, known in zip(batch.column(0).to_pylist(), batch.column(1),
                                           batch.column(2).to_pylist()):
                found = neighbours(text.as_py(), codes)
                context, word = found[:-1], found[1:]
                listed = word[vocab.listed(word)]
                inner = vocab.listed(context) & vocab.listed(word)
                pair = np.where(inner, context * size + word, -2)
                at = np.searchsorted(pairs[:-1], pair)
                met = pairs[at] == pair
                # A pair of a training text that has no seats occurs once.
                bare = inner & ~met & ~may_have_seats(seated, context, word)
                before = context[bare]
                chance = (alone * known + pull[before] * parent[word[bare]]) / (STRENGTH + vocab.counts[before])
                left = ~met & ~bare
                rows.append((row, doc_id, known, len(word), len(listed),
                             float(plain[listed].sum()) - floor * len(word),
                             float(chances[at[met]].sum() + np.log10(chance).sum()),
                             context[left], word[left]))
                row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), FIRST)] if rows
                else [pa.array([], f.type) for f in FIRST], schema=FIRST)

    first = stored(texts.mapInArrow(
        run, "row long, doc_id long, known boolean, n_tokens long, listed long, base double, "
             "part double, contexts array<bigint>, words array<bigint>"), "lm-first")
    others = (first.select("row", "known", F.explode(F.arrays_zip("contexts", "words")).alias("o"))
              .select("row", "known", F.col("o.contexts").alias("context"),
                      F.col("o.words").alias("word")))
    looked_up = by_ends(
        others, vocab,
        model.words.select(F.col("word").alias("context"), F.col("n").alias("size"), "opened"),
        model.words.select("word", F.col("n").alias("times"), "parent"), model.seats)
    seen = F.col("known").cast("int")
    looked_up = (looked_up.withColumns({"n": F.coalesce("n", seen), "tables": F.coalesce("tables", seen)})
                 .fillna(0, ["size", "opened", "times"]).fillna(model.unseen, ["parent"]))
    rare = ~vocab.listed(F.col("word"))
    more = looked_up.groupBy("row").agg(
        F.count_if(rare & (F.col("times") > 0)).alias("found"),
        F.sum(F.when(rare, F.log10(F.col("times") + 1)).otherwise(0.0)).alias("plain"),
        F.sum(F.log10(model.chance())).alias("chance"))
    joined = first.drop("contexts", "words").join(more, "row", "left").fillna(
        0, ["found", "plain", "chance"])
    return joined.select("doc_id", "n_tokens", (F.col("listed") + F.col("found")).alias("n_known"),
                         F.lit(vocab.tokens).cast("long").alias("train_tokens"),
                         (F.col("base") + F.col("plain")).alias("base_score"),
                         (F.col("part") + F.col("chance")).alias("score"))


FIRST = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("known", pa.bool_()),
                   ("n_tokens", pa.int64()), ("listed", pa.int64()), ("base", pa.float64()),
                   ("part", pa.float64()), ("contexts", pa.list_(pa.int64())),
                   ("words", pa.list_(pa.int64()))])
