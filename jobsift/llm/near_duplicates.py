"""Near-duplicate documents by weighted MinHash with darts.

Each shingle of a document owns a strip as wide as its weight. Darts are thrown at
the strips at places and times that depend on the shingle's hash alone, so two
documents see the same darts wherever their strips overlap. Every dart belongs to
one of the signature's coordinates, and each coordinate keeps its earliest dart. Two
documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Only as many darts are thrown as it takes to hit every coordinate, so the
cost grows with the length of the text plus the length of the signature, not with
their product.

Signatures are cut into bands, and documents that agree in a whole band meet in a
bucket. A bucket's members are first compared with its first document, and those that
differ from it with the document most like it. Linked documents form classes, which settles
nearly all members of large groups of copies.

Similar documents may agree in no band by chance. So each document's lowest shingles, taken as
numbers, are buckets too. They are as many as a similar document could lack, and a few more, so all
similar documents share some of them. Documents that share too few with all others together have
no duplicate and are left out here.

Then members of different classes are compared, wherever they could be similar. Two documents
either share a rare shingle, one that only a few documents have, or all their rare shingles set
them apart. So pairs with a common rare shingle are compared, and other members of a bucket only
if enough of their shingles are not rare. Changed words make rare shingles, so this leaves few
pairs even where thousands of documents are a little less alike than the limit. No similar pair
is left out. Only if many documents in one bucket share all their changes with
many others, and still belong to different classes, does the number of pairs grow with the square
of their number. ``exact=False`` leaves out all that follows the bands.

Each comparison uses the exact shingle sets, so no chance agreement links two documents.
Linked documents form classes.

Exact copies are put together beforehand and take part once. NULL counts as the empty
text, and empty texts are copies of each other. Rows without a doc_id have no class, and
rows with equal doc_ids count as one document. Other columns are ignored or passed
through, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.memory import releasing
from jobsift.llm.shingles import WordHashes, mix, shingles
from jobsift.llm.stored import stored
from jobsift.operators.components import connected_components

BANDS, ROWS = 34, 7
SIMILAR = 0.8
RARE = 8  # documents that have a rare shingle, at most
SPARE = 25  # one more low shingle for so many that a similar document must have
EARLIER = 16  # lower keys that a document takes along to each bucket
PLACES_ROWS = 500
BATCH_DARTS = 500_000
BROADCAST_ROWS = 4_000_000
_U = np.uint64


def cells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, 0), (index, 1), ... for each index, as often as its count says."""
    counts = counts.astype(np.int64)
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int,
               k: int = BANDS * ROWS) -> np.ndarray:
    """An n x k table: for each of n weighted sets, the dart kept by each coordinate.

    ``owners`` says which set each element belongs to. Sets without weight get zeros.
    Weight and time are cut into cells of one by one, each with its own short sequence
    of darts, so small sets need no long ones. Darts beyond an element's weight don't
    count.
    """
    kept = np.zeros((n, k), _U)
    totals = np.bincount(owners, weights, n)
    todo, until = totals > 0, first_darts(k) / np.maximum(totals, 1e-300)
    source, cell = cells(np.ceil(weights))
    seeds = mix(elements[source] + cell.astype(_U) * _U(0x9E3779B97F4A7C15))
    width, owner = weights[source] - cell, owners[source]
    while todo.any():
        open_ = np.flatnonzero(todo[owner])
        live, start = cells(np.ceil(until[owner[open_]]))
        live = open_[live]
        time, end = start.astype(np.float64), np.minimum(start + 1, until[owner[live]])
        dart = mix(seeds[live] ^ start.astype(_U) * _U(0xD1342543DE82EF95))
        found = []
        while len(live):
            dart = mix(dart + _U(0xD1B54A32D192ED03))
            time = time - np.log(((dart >> _U(11)).astype(np.float64) + 0.5) / (1 << 53))
            soon = time < end
            live, time, end, dart = live[soon], time[soon], end[soon], dart[soon]
            place = mix(dart ^ _U(0x2545F4914F6CDD1D))
            hit = (place >> _U(40)).astype(np.float64) / (1 << 24) < width[live]
            found.append((owner[live[hit]] * k + (place[hit] & _U(0xFFFFFFFF)).astype(np.int64) % k,
                          time[hit], dart[hit]))
        at, when, which = (np.concatenate(c) for c in zip(*found))
        earliest = np.full(n * k, np.inf)
        np.minimum.at(earliest, at, when)
        first = when == earliest[at]
        kept.reshape(-1)[at[first]] = which[first]
        todo &= np.isinf(earliest.reshape(n, k)).any(1)
        until = until * 2  # for the few sets with a coordinate that no dart has hit
    return kept


def first_darts(k: int) -> float:
    """How many darts hit all of k coordinates, in nearly all cases."""
    return k * np.log(k) + 2 * k


def band_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, keys): the bucket of each band of a document's signature."""
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, sets, held = [], [], 0
            for row, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                found = shingles(text.as_py(), hashes)[0]
                if len(found):
                    ids.append(doc_id)
                    sets.append(found)
                    held += len(found) + first_darts(BANDS * ROWS)
                if ids and (held > BATCH_DARTS or row == batch.num_rows - 1):
                    yield banded(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield banded(ids, sets)

    return docs.mapInArrow(run, "doc_id long, keys array<bigint>")


def banded(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets)
    kept = signatures(owners, elements, np.ones(len(elements)), len(sets))
    keys = np.zeros((len(ids), BANDS), _U) + np.arange(1, BANDS + 1, dtype=_U)
    for row in range(ROWS):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + kept[:, row::ROWS])
    lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                     pa.array(keys.reshape(-1).view(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], names=["doc_id", "keys"])


def low_shingles(docs: DataFrame, similar: float) -> DataFrame:
    """(doc_id, least, keys): the lowest shingles of each document.

    Similar documents have at least ``least`` of them in common. A document of n shingles shares
    all but n - needed(n) with a similar one, so of its lowest n - needed(n) + k it shares k. The
    other one has these among its own lowest too, or the same holds the other way round.
    """
    def needed(n: int) -> int:
        return max(1, int(np.ceil((similar - 1e-9) * n)))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, PLACES_ROWS):
                part = batch.slice(start, PLACES_ROWS)
                least, keys = [], []
                for text in part.column(1):
                    found = shingles(text.as_py(), hashes)[0]
                    n = len(found)
                    least.append(1 + needed(n) // SPARE)
                    keys.append(found[:n - needed(n) + 1 + n // SPARE].view(np.int64) if n else found[:0])
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(least, pa.int64()), lists],
                                                 names=["doc_id", "least", "keys"])

    return docs.mapInArrow(run, "doc_id long, least long, keys array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the sorted shingle set of each document, packed."""
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            packed = [shingles(text.as_py(), hashes)[0].tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                             names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact Jaccard similarity of ``doc`` and ``pivot`` to each pair."""
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), _U) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                values.append(both / (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.float64())],
                names=["doc", "pivot", "similarity"])

    pivots = pairs.select(F.col("pivot").alias("doc_id")).distinct()
    others = sets
    if pairs.count() <= BROADCAST_ROWS:  # 16 bytes each; then only sets that are needed are shuffled
        pairs = F.broadcast(pairs)
        others = sets.join(F.broadcast(pivots), "doc_id", "left_semi")
    joined = (sets.toDF("doc", "a").join(pairs, "doc").join(others.toDF("pivot", "b"), "pivot")
              .select("doc", "pivot", "a", "b"))
    return joined.mapInArrow(run, "doc long, pivot long, similarity double")


def sendable(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of ids unless it is long, so that only it travels in a join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def shared_keys(members: DataFrame) -> DataFrame:
    """The keys of buckets that have more than one row."""
    counts = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return stored(counts.where("n > 1").select("key"), "near-shared")


def with_keys(low: DataFrame, shared: DataFrame) -> DataFrame:
    """(key, doc) of the low shingles that are in ``shared``, which travels as a plain sorted array."""
    last = np.iinfo(np.int64).max  # so that each search ends at some key
    sent = low.sparkSession.sparkContext.broadcast(
        np.sort(np.append(shared.toArrow()["key"].to_numpy(), last)))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PLACES_ROWS):
                part = batch.slice(start, PLACES_ROWS)
                keys = part.column(1).flatten().to_numpy()
                docs = np.repeat(part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy())
                met = sent.value[np.searchsorted(sent.value, keys)] == keys
                yield pa.RecordBatch.from_arrays([pa.array(keys[met]), pa.array(docs[met])],
                                                 names=["key", "doc"])

    return low.select("doc_id", "keys").mapInArrow(run, "key long, doc long")


def low_members(texts: DataFrame, firsts: DataFrame, similar: float) -> DataFrame:
    """(key, doc, least): buckets of low shingles, without documents that share too few of them."""
    low = stored(low_shingles(texts, similar).join(firsts, "doc_id", "left_semi"), "near-low")
    members = low.select(F.explode("keys").alias("key"), F.col("doc_id").alias("doc"))
    shared = shared_keys(members)
    members = with_keys(low, shared) if shared.count() <= BROADCAST_ROWS else members.join(shared, "key")
    members = stored(members.distinct(), "near-low-met")
    least = low.groupBy(F.col("doc_id").alias("doc")).agg(F.min("least").alias("least"))
    enough = members.groupBy("doc").agg(F.count("*").alias("n")).join(least, "doc").where("n >= least")
    enough = sendable(stored(enough.select("doc", "least"), "near-enough"))
    return stored(members.join(enough, "doc").select("key", "doc", "least"), "near-low-buckets")


def compare(members: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """(key, doc, pivot, similarity) of each document and the pivot of its bucket."""
    met = stored(members.join(pivots, "key").where("doc <> pivot"), "near-members")
    judged = stored(similarities(met.select("doc", "pivot").distinct(), sets), "near-pairs")
    return met.join(judged, ["doc", "pivot"])


def meet_pivots(members: DataFrame, sets: DataFrame, similar: float
                ) -> tuple[DataFrame, DataFrame]:
    """Compare each bucket's members with its first document, then with the one most like it.

    Two tables of (key, doc, pivot, similarity): who is similar to the first, and who of the
    others is similar to the second.
    """
    close = F.col("similarity") >= similar
    firsts = members.groupBy("key").agg(F.min("doc").alias("pivot"))
    met = stored(compare(members, firsts, sets), "near-first")
    best = met.where(close).groupBy("key").agg(F.max_by("doc", "similarity").alias("pivot"))
    apart = met.where(~close)
    again = stored(compare(apart.select("key", "doc"), best, sets).where(close), "near-second")
    return met.where(close), again


def shingle_places(sets: DataFrame) -> DataFrame:
    """(doc, shingle): one row for each shingle of each document."""
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PLACES_ROWS):
                part = batch.slice(start, PLACES_ROWS)
                each = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column(1)]
                docs = np.repeat(part.column(0).to_numpy(), [len(x) for x in each])
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.concatenate(each))],
                                                 names=["doc", "shingle"])

    return sets.select("doc_id", "shingles").mapInArrow(run, "doc long, shingle long")


def owner_lists(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """(docs) of each shingle that at most ``most`` documents have, from sorted (shingle, doc) rows."""
    def grouped(shingle: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        counts = np.diff(np.append(first, len(shingle)))
        rare = counts <= most
        ends = np.append(0, np.cumsum(counts[rare])).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(doc[np.repeat(rare, counts)]))
        return pa.RecordBatch.from_arrays([lists], names=["docs"])

    shingle = doc = np.zeros(0, np.int64)
    for batch in batches:
        shingle, doc = (np.append(a, c.to_numpy()) for a, c in zip((shingle, doc), batch.columns))
        last = np.searchsorted(shingle, shingle[-1]) if len(shingle) else 0
        if last:
            yield grouped(shingle[:last], doc[:last])
        # The last shingle may go on in the next batch. One row too many shows that it is not rare.
        shingle, doc = (a[last:last + most + 1].copy() for a in (shingle, doc))
    if len(shingle):
        yield grouped(shingle, doc)


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(docs, shared): how many shingles just these documents have, at most ``RARE`` of them."""
    places = shingle_places(sets).repartition("shingle").sortWithinPartitions("shingle", "doc")
    owners = releasing(partial(owner_lists, most=RARE))
    return (places.select("shingle", "doc").mapInArrow(owners, "docs array<bigint>")
            .groupBy("docs").agg(F.count(F.lit(1)).alias("shared")))


def needed_in_common(similar: float) -> Column:
    """How many shingles a similar pair of sizes ``size`` and ``size2`` shares."""
    return (similar - 1e-9) / (1 + similar) * (F.col("size") + F.col("size2"))


def with_earlier(members: DataFrame) -> DataFrame:
    """Add ``earlier`` to the rows (doc, key, main, size, class, common): the document's next lower keys."""
    own = ["doc", "size", "class", "common"]
    buckets = members.groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("key", "main"))).alias("all"))
    start = F.greatest(F.col("at") - EARLIER, F.lit(0))
    return buckets.select(*own, "all", F.posexplode("all").alias("at", "bucket")).select(
        *own, "bucket.key", "bucket.main",
        F.transform(F.slice("all", start + 1, F.col("at") - start), lambda b: b["key"]).alias("earlier"))


def bucket_pairs(members: DataFrame, similar: float) -> DataFrame:
    """(doc, pivot) pairs of a bucket that are of different classes and have enough common shingles.

    Documents that are nearly similar meet in most of their buckets. They are paired in the first,
    and again only where their ``earlier`` keys have none in common.
    """
    other = members.select("key", F.col("doc").alias("pivot"),
                           *(F.col(c).alias(f"{c}2") for c in ("size", "class", "common", "earlier")))
    pairs = members.where("class <> main").join(other, "key").where(
        (F.col("class") != F.col("class2"))
        & (F.least("common", "common2") >= needed_in_common(similar))
        & ((F.col("class2") == F.col("main")) | (F.col("doc") < F.col("pivot")))
        & ~F.arrays_overlap("earlier", "earlier2"))
    return pairs.select(F.least("doc", "pivot").alias("doc"), F.greatest("doc", "pivot").alias("pivot"))


def open_pairs(low: DataFrame, placed: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """(doc, pivot) pairs of different classes that may be similar.

    ``low`` has the buckets of low shingles, and ``placed`` the size and class of each document.
    """
    known = stored(low.join(placed.select("doc", "class"), "doc"), "near-known")
    # Of two classes in a bucket, one is not its main class. Starting there spares the pairs within that.
    mixed = (known.groupBy("key", "class").agg(F.count("*").alias("n")).groupBy("key")
             .agg(F.max_by("class", "n").alias("main"), F.count("*").alias("classes")))
    known = stored(known.join(mixed.where("classes > 1").select("key", "main"), "key"), "near-open")
    docs = known.groupBy("doc").agg(F.count("*").alias("n"), F.min("least").alias("least"))
    docs = sendable(stored(docs.where("n >= least").select("doc"), "near-open-docs"))
    rare = stored(rare_shingles(sets.join(docs.toDF("doc_id"), "doc_id", "left_semi")), "near-rare")

    own = rare.select(F.explode("docs").alias("doc"), "shared").groupBy("doc").agg(
        F.sum("shared").alias("rare"))
    common = F.col("size") - F.coalesce("rare", F.lit(0))
    one = stored(placed.join(docs, "doc", "left_semi").join(own, "doc", "left")
                 .select("doc", "size", "class", common.alias("common")), "near-sizes")
    other = one.toDF("pivot", "size2", "class2", "common2")
    both, enough = F.least("common", "common2"), needed_in_common(similar)
    sharing = (rare.where(F.size("docs") > 1).select("docs", "shared", F.explode("docs").alias("doc"))
               .select("doc", F.explode("docs").alias("pivot"), "shared").where("doc < pivot")
               .groupBy("doc", "pivot").agg(F.sum("shared").alias("shared"))
               .join(one, "doc").join(other, "pivot")
               .where((F.col("class") != F.col("class2")) & (F.col("shared") + both >= enough)))

    left = known.select("key", "doc", "main").join(
        one.where(F.col("common") >= (similar - 1e-9) * F.col("size")), "doc")
    apart = bucket_pairs(stored(with_earlier(left), "near-left"), similar)
    return sharing.select("doc", "pivot").unionByName(apart).distinct()


def bucket_classes(members: DataFrame, low: DataFrame | None, sets: DataFrame, similar: float
                   ) -> DataFrame:
    """(doc, class) of all documents in buckets, given as (key, doc) rows.

    ``low`` has the buckets of low shingles; without them, not all similar documents are compared.
    """
    first, second = meet_pivots(members, sets, similar)
    links = first.unionByName(second).select(F.col("doc").alias("src"), F.col("pivot").alias("dst"))
    size = (F.length("shingles") / 8).cast("long")
    placed = stored(
        sets.select(F.col("doc_id").alias("doc"), size.alias("size"))
        .join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc", "size", F.coalesce("component", "doc").alias("class")), "near-placed")
    if low:
        pairs = stored(open_pairs(low, placed, sets, similar), "near-more")
        found = similarities(pairs, sets).where(F.col("similarity") >= similar)
        ends = [placed.select(F.col("doc").alias(end), F.col("class").alias(name))
                for end, name in (("doc", "src"), ("pivot", "dst"))]
        joined = connected_components(found.join(ends[0], "doc").join(ends[1], "pivot"))
        placed = placed.join(joined.withColumnRenamed("node", "class"), "class", "left").select(
            "doc", F.coalesce("component", "class").alias("class"))
    return placed.select("doc", "class")


def duplicate_classes(docs: DataFrame, similar: float = SIMILAR, exact: bool = True) -> DataFrame:
    """(doc_id, class_id): class_id is the lowest doc_id among a document's near-duplicates."""
    text = F.coalesce("text", F.lit(""))
    copies = stored(docs.select("doc_id", F.xxhash64(text).alias("h1"),
                                F.xxhash64(F.lit(1), text).alias("h2")), "near-copies")
    firsts = stored(copies.groupBy("h1", "h2").agg(F.min("doc_id").alias("first")), "near-firsts")
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    alone = sendable(firsts.select(F.col("first").alias("doc_id")).where("doc_id IS NOT NULL"))
    keys = stored(band_keys(texts).join(alone, "doc_id", "left_semi"), "near-bands")
    members = keys.select(F.explode("keys").alias("key"), F.col("doc_id").alias("doc"))
    members = stored(members.join(sendable(shared_keys(members)), "key").distinct(), "near-buckets")
    low = low_members(texts, alone, similar) if exact else None
    wanted = members.unionByName(low.select("key", "doc")) if low else members
    wanted = sendable(stored(wanted.select(F.col("doc").alias("doc_id")).distinct(), "near-wanted"))
    sets = shingle_sets(texts.join(wanted, "doc_id", "left_semi"))
    if not copies.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id"])
    sets = stored(sets, "near-sets")
    classes = bucket_classes(members, low, sets, similar).withColumnRenamed("doc", "first")
    grouped = firsts.join(classes, "first", "left").select(
        "h1", "h2", F.coalesce("class", "first").alias("class_id"))
    return copies.join(grouped, ["h1", "h2"]).select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def keep_one(docs: DataFrame, similar: float = SIMILAR, exact: bool = True) -> DataFrame:
    """The first document of each class, with all its columns; one of its rows if it has several."""
    classes = stored(duplicate_classes(docs, similar, exact), "near-classes")
    extra = sendable(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_id")))
    repeated = (classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias("_id"))
                .count().where("count > 1").select("_id"))
    rows, same = docs.select(F.struct("*").alias("doc")), F.col("doc.doc_id") == F.col("_id")
    kept = rows.join(extra, same, "left_anti")
    if not repeated.isEmpty():
        one = (kept.join(repeated, same, "left_semi").groupBy("doc.doc_id")
               .agg(F.first("doc").alias("doc")).select("doc"))
        kept = kept.join(repeated, same, "left_anti").unionByName(one)
    return kept.select("doc.*")
