"""Near-duplicate documents: bottom-k sketches, inverted lists, estimate, exact check.

A document is its set of distinct five-word shingles. Two documents are linked if their sets
have a Jaccard similarity of at least ``threshold``.

1. Each document keeps the smallest hashes of its set (one hash function). Documents with
   equal sets become one class.
2. Inverted lists: the runs of three consecutive retained hashes. Similar documents share
   nearly all hashes, so they share such a run; at a similarity of 0.85 two documents have
   none among their first 40 hashes about once in 10^8 pairs. Documents that only share a
   passage rarely do.
3. A list of ``n`` documents is never turned into all its pairs. A few of its documents act
   as leaders. The union of two sketches estimates how similar each document is to a leader;
   those close enough to it to matter form the leader's group. A document very close to a
   leader is settled: by the triangle inequality of the Jaccard distance, every document it
   could link to is in the same group. The others go through another round, with more
   leaders per list. Those still open after that share a passage rather than being copies of
   each other; their sketches are compared with all others of each list, and similar pairs
   are groups.
4. Groups are compared on full sets. A task returns only links that join two parts, at most
   one per document. Large groups are split into blocks, and each pair of blocks is a task.
5. Connected components of the links give the classes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from qalake.llm.batches import for_texts
from qalake.llm.tokens import mix, shingle_hashes, text_words
from qalake.operators.graph import connected_components
from qalake.session import RunFolder

#: Hashes kept per document, those used for lists, and the hashes in a run.
K, LISTED, RUN = 128, 40, 3
#: Estimated similarity that settles a document, and that puts it in a leader's group. The
#: gap covers the distance of a link and twice the standard error of both estimates.
SETTLED, NEAR = 0.6, 0.3
#: Rounds with leaders, and the estimated similarity of pairs sought after them. At a similarity
#: of 0.85 the estimate is below this less than once in 10^6 pairs.
ROUNDS, ALIKE = 2, 0.68
#: Hashes that one block of a large group or list may hold.
BLOCK_HASHES = 500_000


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            sizes, keys, kept = [], [], []
            for words in text_words(batch.column("text")):
                found = np.unique(shingle_hashes(words, 5))
                sizes.append(len(found))
                keys.append(np.array([found.sum(), mix(found, 9).sum()], np.uint64).tobytes())
                kept.append(found[:K].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_shingles", "set_key", "sketch"])

    return for_texts(documents).select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_key binary, sketch binary")


def _lists(sets: DataFrame) -> DataFrame:
    """``key`` and ``doc`` for every list that a set stands in."""
    def runs(batches):
        for batch in batches:
            found = [np.unique(shingle_hashes(np.frombuffer(s, np.uint64)[:LISTED], RUN)) for s in batch.column("sketch").to_pylist()]
            docs = np.repeat(batch.column("doc").to_numpy(), [len(x) for x in found])
            keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs)], ["key", "doc"])

    return sets.select("doc", "sketch").mapInArrow(runs, "key long, doc long")


@F.pandas_udf(DoubleType())
def _likeness(a, b):
    """Estimated Jaccard similarity of two sketches, from the smallest hashes of their union."""
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))))
        twice = both[1:] == both[:-1]
        # Of the K smallest distinct hashes, those that stand twice are in both sets.
        distinct = np.cumsum(np.concatenate(([True], ~twice)))
        out[i] = (twice & (distinct[1:] <= K)).sum() / min(distinct[-1], K)
    return a.__class__(out)


def _leader_groups(store: RunFolder, sets: DataFrame, lists: DataFrame) -> list[DataFrame]:
    """Groups of documents (``leader``, ``doc``) that hold every pair that may be linked."""
    sketch = sets.select(F.col("doc").alias("_doc"), "sketch")
    groups, led_lists, settled, leaders_per_list, turn = [], [], [], 1, 0
    open_ = lists.withColumn("open", F.lit(True))
    while True:
        # A list matters while one of its documents is unsettled: it may link to a settled one.
        live = open_.groupBy("key").agg(F.count_if("open").alias("_open"), F.count("*").alias("_all")).where("_open > 0 AND _all > 1")
        open_ = store.keep(open_.join(live.select(F.col("key").alias("_key")), F.col("key") == F.col("_key")).drop("_key"), "lists")
        if turn == ROUNDS or open_.isEmpty():
            left = _not_yet_met(open_, reduce(DataFrame.union, led_lists), reduce(DataFrame.union, settled)) if turn else open_
            return [*groups, _similar_in_lists(store.keep(left, "lists"), sketch)]
        order = F.xxhash64(F.lit(turn), "doc")
        heads = _first_of_lists(open_.where("open").select("key", "doc", order.alias("_order")), leaders_per_list)
        heads = store.keep(heads, f"heads-{turn}")
        # A leader that another leader with a smaller order settles steps back; the smallest never
        # does. Leaders are compared first, so that a list meets only those that act.
        ahead = F.xxhash64(F.lit(turn), "leader") < F.xxhash64(F.lit(turn), "doc")
        led = heads.select(F.col("leader").alias("_done")).distinct()
        rivals = _met(open_.join(led, F.col("doc") == F.col("_done"), "left_semi"), heads).where(ahead)
        back = store.keep(_compared(rivals, sketch).where(F.col("like") >= SETTLED).select(F.col("doc").alias("_back")).distinct(), "back")
        acting = _met(open_, heads.join(back, F.col("leader") == F.col("_back"), "left_anti"))
        acting = store.keep(_compared(acting, sketch).where(F.col("like") >= NEAR), f"near-{turn}")
        groups.append(_within_reach(acting))
        led_lists.append(heads)
        settled.append(acting.where(F.col("like") >= SETTLED).select("leader", "doc"))
        led = led.join(back, F.col("_done") == F.col("_back"), "left_anti")
        done = acting.where(F.col("like") >= SETTLED).select(F.col("doc").alias("_done")).union(led).distinct()
        open_ = (open_.join(done, F.col("doc") == F.col("_done"), "left")
                 .select("key", "doc", (F.col("open") & F.col("_done").isNull()).alias("open")))
        leaders_per_list, turn = 2 * leaders_per_list, turn + 1


def _not_yet_met(lists: DataFrame, heads: DataFrame, settled: DataFrame) -> DataFrame:
    """The lists without the documents that a leader of the same list has settled.

    All others of that list have met this leader, so its group holds their links already."""
    leaders = heads.groupBy(F.col("key").alias("_key")).agg(F.collect_set("leader").alias("_leaders"))
    by = settled.groupBy(F.col("doc").alias("_settled")).agg(F.collect_set("leader").alias("_by"))
    return (lists.join(leaders, F.col("key") == F.col("_key"), "left").join(by, F.col("doc") == F.col("_settled"), "left")
            .where(F.col("open") | ~F.coalesce(F.arrays_overlap("_leaders", "_by"), F.lit(False))).select("key", "doc", "open"))


def _within_reach(near: DataFrame) -> DataFrame:
    """The documents near a leader that one settled by it, or the leader itself, could link to.

    A link spans no more than the gap between ``SETTLED`` and ``NEAR``, so the settled document
    that is least like the leader bounds its group. A leader that settles no other has none."""
    edge = near.where(F.col("like") >= SETTLED).groupBy(F.col("leader").alias("_leader")).agg(F.min("like").alias("_edge"))
    return (near.join(edge, F.col("leader") == F.col("_leader")).where(F.col("like") >= F.col("_edge") - (SETTLED - NEAR))
            .select("leader", "doc"))


def _met(lists: DataFrame, heads: DataFrame) -> DataFrame:
    """Each document of the lists with each leader of a list that it stands in."""
    return lists.select("key", "doc").join(heads, "key").where("doc != leader").select("leader", "doc").distinct()


def _compared(pairs: DataFrame, sketch: DataFrame) -> DataFrame:
    """The pairs with ``like``, the estimated similarity of the two."""
    return (pairs.join(sketch, F.col("leader") == F.col("_doc")).select("leader", "doc", F.col("sketch").alias("_a"))
            .join(sketch, F.col("doc") == F.col("_doc")).select("leader", "doc", _likeness("_a", "sketch").alias("like")))


def _first_of_lists(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` documents of each list with the smallest order, as ``key`` and ``leader``."""
    if n == 1:
        return rows.groupBy("key").agg(F.min_by("doc", "_order").alias("leader"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("_order"))
    return rows.withColumn("_at", place).where(F.col("_at") <= n).select("key", F.col("doc").alias("leader"))


def _overlaps(sets: list[np.ndarray]):
    """For each set but the last: its number, the sizes of its overlaps with all later sets,
    and the sizes of their unions."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(ids) + 1, np.int64)
    for i in range(len(sets) - 1):
        mine = ids[starts[i]:starts[i + 1]]
        mark[mine] = 1
        both = np.add.reduceat(mark[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        mark[mine] = 0
        yield i, both, sizes[i] + sizes[i + 1:] - both


def group_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect whatever links at all connect, at most one per set."""
    part, links = np.arange(len(sets)), []
    for i, both, union in _overlaps(sets):
        # Compared in whole hundredths, so that a similarity of exactly the threshold counts.
        hits = i + 1 + np.flatnonzero(100 * both >= round(100 * threshold) * union)
        for joined, at in zip(*np.unique(part[hits], return_index=True), strict=True):
            if joined != part[i]:
                links.append((i, int(hits[at])))
                part[part == joined] = part[i]
        if (part == part[0]).all():
            break
    return links


def _estimates(sketches: list[np.ndarray]):
    """For each sketch but the last: its number, and its estimated similarity to all later ones,
    as ``_likeness`` has it."""
    sizes = np.array([len(s) for s in sketches])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    _, ids = np.unique(np.concatenate(sketches), return_inverse=True)
    rank = np.arange(1, len(ids) + 1) - np.repeat(starts[:-1], sizes)
    mark = np.zeros(len(ids) + 1, np.int64)
    for i in range(len(sketches) - 1):
        mine, rest = ids[starts[i]:starts[i + 1]], starts[i + 1]
        mark[mine] = rank[starts[i]:rest]
        theirs = mark[ids[rest:]]
        mark[mine] = 0
        common = np.concatenate(([0], np.cumsum(theirs > 0)))
        cuts = starts[i + 1:] - rest
        # The n-th common hash stands behind all smaller ones of both, of which n - 1 are common.
        place = theirs + rank[rest:] - (common[1:] - np.repeat(common[cuts[:-1]], sizes[i + 1:]))
        first = np.add.reduceat((theirs > 0) & (place <= K), cuts[:-1], dtype=np.int64)
        yield i, first / np.minimum(K, sizes[i] + sizes[i + 1:] - np.diff(common[cuts]))


def _similar_pairs(members: list[tuple[np.ndarray, bool]]) -> list[tuple[int, int]]:
    """Similar pairs of sketches of which one at least is open."""
    order = sorted(range(len(members)), key=lambda i: not members[i][1])
    rows = islice(_estimates([members[i][0] for i in order]), sum(is_open for _, is_open in members))
    return [(order[i], order[j]) for i, like in rows for j in i + 1 + np.flatnonzero(like >= ALIKE)]


def _deal(members: DataFrame, size: Column) -> DataFrame:
    """Split the groups of ``members`` (``group``, ``doc``) into pairs of blocks ``i``, ``j``.

    ``size`` is what a member adds to its block. A group that fits one block stays whole."""
    blocks = members.groupBy(F.col("group").alias("_group")).agg(F.ceil(F.sum(size) / BLOCK_HASHES).cast("int").alias("_n"))
    own, other = F.pmod(F.xxhash64("doc"), F.col("_n")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    return (members.join(blocks, F.col("group") == F.col("_group"))
            .select("group", "doc", own.alias("_own"), other.alias("_other"))
            .select("group", "doc", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")))


def _compare_blocks(rows: DataFrame, read: Callable, compare: Callable) -> DataFrame:
    """Pairs ``src``, ``dst`` that ``compare`` finds among the sets of each dealt block pair.

    ``read`` turns a batch into one set of hashes per row."""
    def run(batches):
        key, docs, sets = None, [], []
        for batch in batches:
            out = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "i", "j")), strict=True)
            for here, doc, hashes in zip(keys, batch.column("doc").to_pylist(), read(batch), strict=True):
                if here != key:
                    out += [(docs[a], docs[b]) for a, b in (compare(sets) if len(sets) > 1 else ())]
                    key, docs, sets = here, [], []
                docs.append(doc)
                sets.append(hashes)
            yield _pairs(out)
        yield _pairs([(docs[a], docs[b]) for a, b in (compare(sets) if len(sets) > 1 else ())])

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "group", "i", "j").sortWithinPartitions("group", "i", "j", "doc")
            .mapInArrow(run, "src long, dst long"))


def _similar_in_lists(lists: DataFrame, sketch: DataFrame) -> DataFrame:
    state = lists.select(F.col("key").alias("_key"), F.col("doc").alias("_member"), "open")
    rows = (_deal(lists.select(F.col("key").alias("group"), "doc"), F.lit(K)).join(sketch, F.col("doc") == F.col("_doc"))
            .join(state, (F.col("group") == F.col("_key")) & (F.col("doc") == F.col("_member"))))

    def read(batch):
        return [(np.frombuffer(x, np.uint64), o) for x, o in zip(*(batch.column(c).to_pylist() for c in ("sketch", "open")), strict=True)]

    found = _compare_blocks(rows.select("group", "i", "j", "doc", "sketch", "open"), read, _similar_pairs)
    return found.select(F.col("src").alias("leader"), F.col("dst").alias("doc")).distinct()


def _members(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``group``, ``doc`` and the document's ``n_shingles``, for leaders too."""
    members = groups.union(groups.select("leader", F.col("leader").alias("doc"))).distinct()
    return (members.join(sets.select(F.col("doc").alias("_doc"), "n_shingles"), F.col("doc") == F.col("_doc"))
            .select(F.col("leader").alias("group"), "doc", "n_shingles"))


def _verified_links(documents: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Links ``src``, ``dst`` within the groups, confirmed on the full sets."""
    dealt = _deal(members, F.col("n_shingles"))
    texts = documents.select(F.col("doc_id").cast("long").alias("_id"), "text")
    rows = dealt.join(texts, F.col("doc") == F.col("_id")).select("group", "i", "j", "doc", "text")
    return _compare_blocks(rows, lambda batch: (np.unique(shingle_hashes(words, 5)) for words in text_words(batch.column("text"))),
                           lambda sets: group_links(sets, threshold))


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in rows], pa.int64()), pa.array([b for _, b in rows], pa.int64())],
                                      ["src", "dst"])


def _equal_sets(sketched: DataFrame) -> DataFrame:
    """Classes of documents with equal sets that aren't empty; ``doc`` is the first of each."""
    return (sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles")
            .agg(F.min("doc_id").cast("long").alias("doc")))


def near_duplicates(documents: DataFrame, threshold: float = 0.85) -> DataFrame:
    """The class of near-duplicates of every document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (whether the document is that one). Null, empty and
    word-less texts have no shingles and are linked with nothing; a text of fewer than five
    words is one shingle. ``doc_id`` is an integer and identifies a row; rows that repeat one
    are returned each. A row with a null id is kept and has a null component."""
    if not 0.8 <= threshold <= 1:
        raise ValueError("the lists find links from a similarity of 0.8 on")
    store = RunFolder(documents.sparkSession, "neardup")
    every = store.keep(sketches(documents), "sketches")
    # A class's sketch is read from its first document, so copies are not shuffled with theirs.
    sets = store.keep(every.join(_equal_sets(every).select("doc"), F.col("doc_id") == F.col("doc"))
                      .select("doc", "n_shingles", "sketch").dropDuplicates(["doc"]), "sets")
    every = store.keep(every.drop("sketch"), "sketches")  # in place of the larger table
    # Stored with their sizes, which dealing them out reads twice.
    groups = store.keep(_members(reduce(DataFrame.union, _leader_groups(store, sets, _lists(sets))), sets), "groups")
    # Nothing reads these any more; they make room for the texts that are compared.
    store.drop("sets", "lists", "back", *[f"{name}-{turn}" for name in ("heads", "near") for turn in range(ROUNDS)])
    links = store.keep(_verified_links(documents, groups, threshold), "links")
    parts = connected_components(links).select(F.col("node").alias("_node"), "component")
    store.drop("groups", "links")
    classes = (_equal_sets(every).join(parts, F.col("doc") == F.col("_node"), "left")
               .select("set_key", "n_shingles", F.coalesce("component", "doc").alias("doc")))
    copies = classes.select(F.col("set_key").alias("_key"), F.col("n_shingles").alias("_n"), F.col("doc").alias("_first"))
    out = every.select("doc_id", "n_shingles", "set_key").join(
        copies, (F.col("set_key") == F.col("_key")) & (F.col("n_shingles") == F.col("_n")), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_first", F.col("doc_id").cast("long")))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
