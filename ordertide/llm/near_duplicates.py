"""Joining near-duplicate documents by the Jaccard similarity of word shingles.

Two documents link if the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more.  The join is exact:

1. Documents with equal sets become one node.
2. Shingles get one global order, frequent ones last.  Linked documents share
   one of the first fifth of their shingles in that order, and k of them if the
   prefixes are longer by k - 1, so only prefixes are shuffled.  The documents
   that share a shingle form a group under the smallest of them.  As k shingles
   must match, each document can leave the groups that rest on its fewest
   matches: common passages bring unlike documents together in few shingles.
3. Within a group, each document's prefix is lengthened as far as pays off: with
   a prefix longer by k - 1 shingles, a partner has to share k of them.  The
   lists to read grow, the candidates to verify become fewer; the estimate uses
   the list lengths of the group.  Candidates that are not connected yet are
   verified on their full sets.
4. Large groups are split into blocks that each hold the group's head, one document.
   Only documents that are not connected to it within their block meet the
   other blocks.  So a huge group of close copies costs as much as it has rows.

Groups return a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.components import connected_components
from ordertide.llm.tables import distinct_texts, read_corpus
from ordertide.llm.texts import mix, shingles, slices, words
from ordertide.session import checkpoint_root

WIDTH = 5
#: Similarity in percent, so that comparisons stay in whole numbers.
PERCENT = 80

#: Percent of a document's shingles by which its prefix is lengthened for all groups.
EXTRA_PERCENT = 5

SKETCH_BITS = 18
#: Text bytes of one block of a group.
BLOCK_BYTES = 8 << 20
#: Up to this many ids, the documents in groups are found by a broadcast, else by a shuffle.
BROADCAST_IDS = 1 << 20


def shingle_sets(texts: pa.Array, heat: np.ndarray | None = None) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit values, frequent ones last.

    ``heat`` grades the frequency of each hash range; the grade takes the top six
    bits, so the values of all texts follow one order.
    """
    h, first = shingles(words(texts), WIDTH)
    cell = (h >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    h = h >> np.uint64(6)
    if heat is not None:
        h = h | heat[cell] << np.uint64(58)
    return [np.unique(h[a:b]) for a, b in zip(first[:-1], first[1:])]


def prefix_size(n: int | np.ndarray) -> int | np.ndarray:
    """Shingles of which two linked sets share at least one."""
    return n - -(-PERCENT * n // 100) + 1


def extra_matches(n: int | Column) -> int | Column:
    """Matches beyond the first that linked sets of at least ``n`` shingles share in their prefixes.

    It grows with ``n``, so the smaller set of a pair decides.
    """
    return n * EXTRA_PERCENT // 100 if isinstance(n, int) else F.floor(n * EXTRA_PERCENT / 100)


def _content(shingle_set: np.ndarray) -> np.uint64:
    """A hash of the set that does not depend on the shingles' order."""
    return mix((shingle_set & np.uint64((1 << 58) - 1)) + np.uint64(1)).sum()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sets = shingle_sets(part.column("text"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_shingles": np.array([len(s) for s in sets], np.int64),
            "content": np.array([_content(s) for s in sets], np.uint64).view(np.int64),
            "check": np.array([mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum() for s in sets], np.uint64).view(np.int64)})


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for part in slices(batches):
        h, _ = shingles(words(part.column("text")), WIDTH)
        total += np.bincount((h >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": cell, "n": total[cell]})


def frequency_grades(documents: DataFrame) -> np.ndarray:
    """How far each hash range of shingles exceeds the usual count, as a power of two.

    A range that holds one frequent shingle stands out from the noise of rare
    ones.  The table has a fixed size; it only decides the order of shingles, so
    errors cost time but no links.
    """
    rows = (documents.select("text").mapInArrow(_sketch, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << SKETCH_BITS)
    counts[rows.cell] = rows.n
    usual = np.median(counts)
    over = (counts - usual) / (4 * np.sqrt(usual) + 4)
    return np.floor(np.log2(np.maximum(over, 0.5)) + 1).clip(0, 63).astype(np.uint64)


def _gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after another."""
    end = np.cumsum(size)
    return np.repeat(start - end + size, size) + np.arange(end[-1] if len(end) else 0)


def link_sets(sets: list[np.ndarray], asks: np.ndarray | None = None) -> np.ndarray:
    """The first member of each set's component among ``sets``.

    With ``asks``, only pairs with at least one asking set are compared.
    """
    count = len(sets)
    root = np.arange(count)
    size = np.array([len(s) for s in sets])
    if count < 2:
        return root
    first = np.cumsum(size) - size
    owner = np.repeat(np.arange(count), size)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    length = np.bincount(term)
    by_term = np.argsort(term, kind="stable")
    lists, list_start = owner[by_term], np.cumsum(length) - length

    need = np.ones(count, np.int64)
    short = prefix_size(size)
    for i in range(count):
        others = length[term[first[i]:first[i] + size[i]]] - 1
        if others[:short[i]].any():
            read = np.cumsum(others)[short[i] - 1:]
            # At most read / k documents share k of the lists, and each costs its whole set.
            need[i] = 1 + np.argmin(read * (1 + size[i] / np.arange(1, len(read) + 1)))
    prefix = short + need - 1
    in_prefix = np.arange(len(term)) - first[owner] < prefix[owner]
    listed = in_prefix[by_term]
    short_lists, kept = lists[listed], np.bincount(term[in_prefix], minlength=len(length))
    short_start = np.cumsum(kept) - kept

    for i in range(count):
        if asks is not None and not asks[i]:
            continue
        own = term[first[i]:first[i] + prefix[i]]
        if kept[own].max(initial=0) < 2:
            continue
        shared = np.bincount(short_lists[_gather(short_start[own], kept[own])], minlength=count)
        near = (shared >= np.minimum(need[i], need)) & (root != root[i])
        near &= (100 * size >= PERCENT * size[i]) & (100 * size[i] >= PERCENT * size)
        if asks is None:
            near[i:] = False
        near = np.flatnonzero(near)
        if not len(near):
            continue
        own = term[first[i]:first[i] + size[i]]
        common = np.bincount(lists[_gather(list_start[own], length[own])], minlength=count)[near]
        linked = near[100 * common >= PERCENT * (size[i] + size[near] - common)]
        if len(linked):
            joined = np.isin(root, np.append(root[linked], root[i]))
            root[joined] = root[joined].min()
    return root


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows of one ``leader`` and ``block`` come together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        leader = batch.column("leader").to_numpy()
        block = batch.column("block").to_numpy()
        border = np.flatnonzero((np.diff(leader) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *border], [*border, batch.num_rows]):
            if a == b:
                continue
            key = (leader[a], block[a])
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_batches(held)


def _link_groups(members: DataFrame, heat: np.ndarray) -> DataFrame:
    """Components within each (leader, block).

    Returns ``leader, doc_id, n_shingles, linked_to`` and ``settled``, which tells
    whether a document is connected to the group's head.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            asks = group.column("asks").to_numpy(zero_copy_only=False)
            ids = group.column("doc_id").to_numpy()
            sets = shingle_sets(group.column("text"), heat)
            root = link_sets(sets, None if asks.all() else asks)
            leads = root[group.column("leads").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_pydict({
                "leader": group.column("leader"), "doc_id": ids, "n_shingles": np.array([len(s) for s in sets]),
                "linked_to": ids[root], "settled": np.isin(root, leads)})

    return (members.select("leader", "block", "doc_id", "asks", "leads", "text")
            .repartition("leader", "block").sortWithinPartitions("leader", "block")
            .mapInArrow(link, "leader long, doc_id long, n_shingles long, linked_to long, settled boolean"))


def _blocks(n_shingles: str) -> Column:
    """Blocks for sets of this many shingles, at about eight text bytes each."""
    return F.ceil(F.sum(n_shingles) * 8 / BLOCK_BYTES)


def _spread(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _links(texts: DataFrame, members: DataFrame, sizes: DataFrame, heat: np.ndarray) -> DataFrame:
    """Edges ``a, b`` that connect all linked documents of every group.

    ``texts`` has the groups' documents with their ``content``, ``members`` the
    contents of each group, named by its ``leader``, with the ``head`` that every
    block holds, and ``sizes`` the number of shingles per content.
    """
    blocks = (members.join(sizes, "content").groupBy("leader").agg(_blocks("n_shingles").alias("blocks")))
    placed = (texts.join(members.join(blocks, "leader"), "content")
              .withColumn("leads", F.col("content") == F.col("head"))
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks")))
    # The head goes to every block of its group.
    within = placed.withColumn("asks", F.lit(True)).withColumn("block", F.explode(
        F.when(F.col("leads"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))))
    found = _link_groups(within, heat).checkpoint()
    split = blocks.where("blocks > 1").select("leader")
    open_ = found.where("not settled").join(split, "leader").select("leader", "doc_id", "n_shingles").distinct()
    if not open_.isEmpty():
        parts = open_.groupBy("leader").agg(_blocks("n_shingles").alias("parts"))
        around = placed.join(parts, "leader")
        asking = (around.join(open_.select("leader", "doc_id"), ["leader", "doc_id"], "left_semi")
                  .withColumn("asks", F.lit(True)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts"))
                  .withColumn("own", _spread("blocks")))
        asked = around.withColumn("asks", F.lit(False)).withColumn("part", _spread("parts"))
        across = asking.unionByName(asked).withColumn("block", F.col("own") * F.col("parts") + F.col("part"))
        found = found.union(_link_groups(across, heat))
    return found.select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b")).where("a <> b")


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate component of every document.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id reachable by links, itself included.  A text of one to four words
    has one shingle, all its words; a NULL or blank text has none and links with
    nothing.  Rows that repeat an id are taken for copies of one document.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = texts.mapInArrow(_signatures, "doc_id long, n_shingles long, content long, check long").checkpoint()
    same_set = ["content", "check", "n_shingles"]
    nodes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    heat = frequency_grades(texts)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [s for s in shingle_sets(part.column("text"), heat) if len(s)]
            if sets:
                size = [prefix_size(len(s)) + extra_matches(len(s)) for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate([s[:n] for s, n in zip(sets, size)]).view(np.int64),
                    "content": np.repeat(np.array([_content(s) for s in sets], np.uint64), size).view(np.int64)})

    # Documents with equal sets post equal rows, which collapse before the shuffle.
    posted = texts.mapInArrow(postings, "shingle long, content long")
    shared = (posted.groupBy("shingle").agg(F.min("content").alias("leader"), F.max("content").alias("last"))
              .where("leader < last").select("shingle", "leader"))
    contents = signed.where("n_shingles > 0").groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n_shingles"))
    matched = (posted.join(shared, "shingle").groupBy("leader", "content").agg(F.count(F.lit(1)).alias("rows"))
               .join(contents, "content").withColumn("matches", F.col("rows") / F.col("copies")))
    # Two documents can leave groups with half of the extra matches each and still meet.
    fewest = Window.partitionBy("content").orderBy("matches", "leader").rowsBetween(Window.unboundedPreceding, 0)
    spare = F.floor(extra_matches(F.ceil(F.col("n_shingles") * PERCENT / 100)) / 2)
    stays = (matched.withColumn("left_out", F.sum("matches").over(fewest)).where(F.col("left_out") > spare)
             .select("leader", "content").checkpoint())
    heads = (stays.groupBy("leader").agg(F.min("content").alias("head"), F.max("content").alias("last"))
             .where("head < last").select("leader", "head"))
    members = stays.join(heads, "leader").select("leader", "content", "head").checkpoint()
    ids = (nodes.join(members.select("content").distinct(), "content", "left_semi")
           .select(F.col("node").alias("doc_id"), "content").checkpoint())
    wanted = texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")
    edges = _links(wanted, members, nodes.select("content", "n_shingles"), heat)
    named = (nodes.join(connected_components(edges), "node", "left")
             .select(*same_set, F.coalesce("component", "node").alias("component")))
    return (signed.join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Of rows that repeat an id and its text one stays; different texts of one id
    are judged each on its own.
    """
    rows = distinct_texts(documents)
    gone = (find_near_duplicates(rows.select(F.col("own_id").alias("doc_id"), "text"))
            .where("doc_id <> component_id").select(F.col("doc_id").alias("own_id")))
    return rows.join(gone, "own_id", "left_anti").select("row.*")


def near_duplicates_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))
