"""Near-duplicate texts: a join of documents on the Jaccard similarity of their shingles.

The join follows chosen paths.  A run starts each set on a path of sampled tokens, here
min-hash values, which similar sets share with the probability of their similarity.  Sets
on equal paths form buckets.  Small buckets are compared set by set; larger ones are split
again by further sampled tokens, two for each path, so that a similar pair very likely
stays together on one of them.  Runs repeat with other tokens until the target recall.

Only links that keep each bucket's similar sets connected leave it, strongest first, and
every link is checked on the whole sets.  Where sets of a bucket stay apart though they may
be similar, all their whole sets are compared.  Classes are the connected components.

Similar sets share a class, so the links of each set are counted at last by comparing all
whole sets of a class, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.sieve import places, sieve
from tierline.llm.tables import checkpointed, columns, free_name, limit_batches, load
from tierline.llm.words import blocks, mix, shingles, words

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.999
#: Min-hash values of a set, tokens on a path before its first bucket, sets in a bucket that
#: is not split, how often a larger one is, and sets compared at once in what is left then.
HASHES, FIRST, SMALL, SPLITS, PART = 128, 3, 64, 3, 256
#: Estimates scatter; links this far below the threshold are still checked on whole sets, and
#: a set whose strongest link is no further above it sends this many to be checked.
MARGIN, CHOICES = 0.12, 2

#: Different sets of the corpus for each task of the steps that follow their signatures.
TASK_SETS = 4096
#: Links in one partition while classes are formed.
LINKS = 1 << 15
#: Sets of a class in one block while its links are counted, and the bytes of their shingles.
BLOCK_SETS, BLOCK_BYTES = 1024, 3 << 20

_SEEDS = np.random.default_rng(5).integers(1, 2**32, (2, HASHES), dtype=np.uint32)
_SEEDS[1] |= 1


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: the first row, the different shingle hashes row by row and
    where each row's hashes start (one more than rows)."""
    for first, offsets, data in blocks(column):
        hashes, rows, _, _ = words(offsets, data)
        hashes, rows = shingles(hashes, rows, SHINGLE)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        yield first, hashes, np.searchsorted(rows, np.arange(len(offsets)))


def _row_key() -> Column:
    """A hash of doc_id and text, which tells rows apart that share a doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _row_key().alias("row_key"))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, text_key (a hash of the text), a 128-bit hash of the shingle set (s1,
    s2) and its min-hash values (16 bits of each, which others share by chance once in 65,536
    times), for each row of ``docs`` that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, starts in _sets(batch.column(1)):
                some = np.flatnonzero(np.diff(starts))
                at = starts[some]
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                values = np.empty((len(some), HASHES), np.uint32)
                if len(some):
                    for k in range(HASHES):
                        values[:, k] = np.minimum.reduceat((low ^ _SEEDS[0, k]) * _SEEDS[1, k], at)
                total = lambda x: pa.array((np.add.reduceat(x, at) if len(some) else x[:0]).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * HASHES), pa.array((values ^ values >> np.uint32(16)).astype(np.uint16).ravel().view(np.int16)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(some + first)) for k in (0, 2, 3)), total(hashes), total(mix(hashes)), lists],
                    names=["doc_id", "row_key", "text_key", "s1", "s2", "values"],
                )

    keyed = _keyed(docs).withColumn("text_key", F.xxhash64("text"))
    return keyed.mapInArrow(run, "doc_id long, row_key long, text_key long, s1 long, s2 long, values array<smallint>")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and the different shingle hashes of the rows in ``wanted`` (set_id, row_key), as
    six bytes each: enough to tell the shingles of two texts apart, and a quarter less to
    shuffle.  Other rows are dropped before they are hashed."""

    place, taken = places(wanted.select("row_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(taken(batch.column(3))))
            for first, hashes, starts in _sets(batch.column(1)):
                data = hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
                sets = [data[6 * a : 6 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(2)[first : first + len(sets)], pa.array(sets, pa.binary())], names=["row_key", "shingles"])

    sets = _keyed(docs).withColumn("place", place(F.col("row_key"))).mapInArrow(run, "row_key long, shingles binary")
    return sets.dropDuplicates(["row_key"]).join(wanted, "row_key").select("set_id", "shingles")


def _value(path: Column, seed: int) -> Column:
    """The min-hash value that ``path`` samples from a set."""
    return F.get("values", F.pmod(F.xxhash64(path, F.lit(seed)), F.lit(HASHES)).cast("int"))


def first_paths(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Each set's first path in each run.  One run keeps a pair at the threshold together
    with probability threshold ^ FIRST, which gives the number of runs."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**FIRST))

    def path(run: int) -> Column:
        return F.xxhash64(F.lit(run), *(F.get("values", F.lit((run * FIRST + k) % HASHES)) for k in range(FIRST)))

    return sets.select("set_id", F.explode(F.array(*(path(r) for r in range(runs)))).alias("path"))


def split_paths(rows: DataFrame) -> DataFrame:
    """Lead each path on by one sampled token and, as another path, by a second one."""
    on = lambda seed: F.xxhash64("path", F.lit(seed), _value(F.col("path"), seed))
    return rows.select("set_id", "values", F.explode(F.array(on(1), on(2))).alias("path"))


def alike_paths(rows: DataFrame, threshold: float) -> DataFrame:
    """The paths in ``rows`` (path, set_id, values) whose sets are so much alike, judged by the
    values that they share with one of them, that more tokens would hardly part them."""
    seen = range(0, HASHES, 4)
    one = rows.groupBy("path").agg(F.min_by("values", "set_id").alias("one"))
    shared = reduce(lambda x, y: x + y, ((F.get("values", F.lit(k)) == F.get("one", F.lit(k))).cast("int") for k in seen))
    return rows.join(one, "path").groupBy("path").agg(F.avg(shared / len(seen)).alias("alike")).where(F.col("alike") >= threshold - 2 * MARGIN).select("path")


def buckets(sets: DataFrame, threshold: float, recall: float, tasks: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Sets to compare: bucket, set_id and values; and set_id, path and n of the large buckets
    that are not split, if any.

    Those hold sets that are alike throughout, or are still large after all splits.  They are dealt out to parts at random, and the
    smallest set joins every part, so no task holds the whole bucket; ``linked_across`` then
    compares the parts with each other."""

    def shared(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows on paths of few and of many sets.  A set alone on its path is done."""
        counts = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        rows = paths.join(counts, "path")
        if "values" not in rows.columns:
            rows = rows.join(sets, "set_id")
        rows = checkpointed(rows.select("set_id", "values", "path", "n"), tasks)
        return rows.where(F.col("n") <= SMALL).select("path", F.lit(0).alias("part"), "set_id", "values"), rows.where(F.col("n") > SMALL)

    out, large = shared(first_paths(sets, threshold, recall))
    whole = []
    for _ in range(SPLITS):
        if large.isEmpty():
            break
        alike = checkpointed(alike_paths(large, threshold), tasks)
        whole.append(large.join(alike, "path", "left_semi"))
        small, large = shared(split_paths(large.join(alike, "path", "left_anti")))
        out = out.unionByName(small)
    large = reduce(DataFrame.unionByName, whole, large)
    if large.isEmpty():
        return out, None
    large = checkpointed(large, tasks)
    parts = F.ceil(F.col("n") / (PART - 1)).cast("int")
    dealt = large.select("path", F.pmod(F.xxhash64("set_id", "path"), parts).cast("int").alias("part"), "set_id", "values")
    first = large.groupBy("path").agg(F.min("set_id").alias("set_id"), F.first("n").alias("n")).join(sets, "set_id")
    first = first.select("path", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "set_id", "values")
    return out.unionByName(dealt).unionByName(first), large.select("path", "set_id", "n")


def _strongest_links(ids: np.ndarray, values: np.ndarray, threshold: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """A maximum spanning forest over the estimated similarities, with a choice of links
    wherever the strongest one may fail the check.  Also (tree, id) for the sets of each tree
    between which more links are possible."""
    near = np.stack([(values == v).mean(1) for v in values])
    away, joined = np.arange(1, len(ids)), np.zeros(len(ids), bool)
    link, out = near[0, 1:].copy(), []
    tree, trees = np.zeros(len(ids), np.int64), 1
    joined[0] = True
    possible = ((near >= threshold - MARGIN).sum(1) - 1) / 2
    while len(away):
        k = int(link.argmax())
        new = away[k]
        if link[k] >= threshold - MARGIN:
            to = np.flatnonzero(joined & (near[new] >= threshold - MARGIN))
            to = to[np.argsort(-near[new, to], kind="stable")][: 1 if link[k] >= threshold + MARGIN else CHOICES]
            out += [(int(ids[t]), int(ids[new])) for t in to]
            tree[new] = tree[to[0]]
            possible[new] -= len(to)
        else:
            tree[new], trees = trees, trees + 1
        joined[new] = True
        away, link = np.delete(away, k), np.delete(link, k)
        link = np.maximum(link, near[new, away])
    more = np.bincount(tree, possible)[tree] > 0
    return out, list(zip(tree[more].tolist(), ids[more].tolist()))


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Whole groups of rows with equal ``keys``, from batches sorted by them: some groups in a
    table, and where each starts, with the end of the last one."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not rest.num_rows:
            continue
        rest, new = rest.combine_chunks(), np.zeros(rest.num_rows - 1, bool)
        for key in keys:
            values = rest[key].to_numpy()
            new |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(new) + 1).tolist()]
        if batch is None:
            edges.append(rest.num_rows)  # else the last group may go on in the next batch
        if len(edges) > 1:
            yield rest.slice(0, edges[-1]), edges
            rest = rest.slice(edges[-1])


def candidate_links(compared: DataFrame, threshold: float) -> DataFrame:
    """Links (a < b) found inside the buckets.  Rows without b name the sets (a) between which
    more links are possible, by ``path`` and ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _groups(batches, "path", "part"):
            path, part, ids = (table[c].to_numpy() for c in ("path", "part", "set_id"))
            values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), HASHES)
            found, more = set(), []
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    own, at = np.unique(ids[a:b], return_index=True)
                    sent, open_trees = _strongest_links(own, values[a:b][at], threshold)
                    found.update(sent)
                    more += [(i, None, int(path[a]), int(part[a]) * 2 * PART + tree) for tree, i in open_trees]
            rows = [(min(pair), max(pair), None, None) for pair in found] + more
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 4], names=["a", "b", "path", "part"])

    sorted_rows = compared.repartition("path", "part").sortWithinPartitions("path", "part")
    return sorted_rows.mapInArrow(run, "a long, b long, path long, part long")


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, 6)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, 2:] = short
    return whole.view(np.uint64).ravel()


def _similarities(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each of the packed shingle sets in turn, its Jaccard similarity with all of them."""
    sets = [_unpacked(x) for x in column]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(names), np.int32)
    for start, size in zip(starts, sizes):
        own[flat[start : start + size]] = 1
        common = np.add.reduceat(own[flat], starts)
        own[flat[start : start + size]] = 0
        yield common / (sizes + size - common)


def checked_links(links: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``links`` whose whole shingle ``sets`` have a Jaccard similarity of ``threshold`` or
    more, with that ``similarity``."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            both = np.concatenate([_unpacked(a), _unpacked(b)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(common / (len(both) - common))
        return pa.array(out, pa.float64())

    once = jaccard.asNondeterministic()  # else the filter would compare again
    left = links.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", once("left", "right").alias("similarity")).where(F.col("similarity") >= threshold).distinct()


def links_between(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links that join the classes within each group (path, part, set_id, class_id) wherever
    whole shingle ``sets`` of two classes are similar."""

    def run(table: pa.Table) -> pa.Table:
        ids, classes, out = table["set_id"].to_numpy(), table["class_id"].to_numpy().copy(), []
        for i, similar in enumerate(_similarities(table["shingles"])):
            for j in np.flatnonzero((similar >= threshold) & (classes != classes[i])):
                if classes[j] != classes[i]:
                    out.append((min(ids[i], ids[j]), max(ids[i], ids[j]), similar[j]))
                    classes[classes == classes[j]] = classes[i]
        a, b, similarity = list(zip(*out)) or [()] * 3
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "similarity": pa.array(similarity, pa.float64())})

    return groups.join(sets, "set_id").groupBy("path", "part").applyInArrow(run, "a long, b long, similarity double").distinct()


def components(links: DataFrame, tasks: int | None = None) -> DataFrame:
    """set_id and class_id, the smallest id it is connected with, for every id in ``links``
    (a, b).  Each round links every id's larger neighbours to its smallest one, then its
    smaller ones, which shortens all paths until only stars are left.  The links lie in as few
    partitions as their number asks for, as there are many rounds."""
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), tasks)
    count, before = links.count(), None
    while True:
        parts = math.ceil(count / LINKS) or 1
        both = links.coalesce(parts).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        small = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
        links = checkpointed((small.coalesce(parts) if parts == 1 else small).distinct(), tasks)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        count, before = state[0], state
    return links.select(F.col("a").alias("set_id"), F.col("b").alias("class_id")).union(links.select("b", "b").distinct())


def _classed(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``sets`` with their class_id; a set without links is a class of its own."""
    return sets.join(classes, "set_id", "left").withColumn("class_id", F.coalesce("class_id", "set_id"))


def linked(found: DataFrame, shingled: DataFrame, threshold: float, links: DataFrame | None = None, classes: DataFrame | None = None, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Checked links and their classes, after all similar sets within each bucket are joined.
    ``found`` comes from ``candidate_links``, ``shingled`` holds the whole sets.

    The strongest links are checked first.  Where they leave sets of a bucket in different
    classes though more links are possible, the whole sets are compared with each other."""
    new = found.where("b IS NOT NULL").select("a", "b").distinct()
    if classes is not None:
        side = lambda x: classes.select(F.col("set_id").alias(x), F.col("class_id").alias(f"class_{x}"))
        new = new.join(side("a"), "a", "left").join(side("b"), "b", "left").where("coalesce(class_a, a) != coalesce(class_b, b)").select("a", "b")
    new = checked_links(new, shingled, threshold)
    links = checkpointed(new if links is None else links.unionByName(new), tasks)
    classes = checkpointed(components(links, tasks), tasks)
    more = checkpointed(_classed(found.where("b IS NULL").select("path", "part", F.col("a").alias("set_id")), classes), tasks)
    apart = more.groupBy("path", "part").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    more = checkpointed(more.join(apart.select("path", "part"), ["path", "part"]), tasks)
    if not more.isEmpty():
        new = checkpointed(links_between(more, shingled, threshold), tasks)
        if not new.isEmpty():
            links = checkpointed(links.unionByName(new).distinct(), tasks)
            classes = checkpointed(components(links, tasks), tasks)
    return links, classes


def linked_across(large: DataFrame, sets: DataFrame, shingled: DataFrame, threshold: float, links: DataFrame, classes: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``links`` and ``classes`` after all similar sets within each large bucket are joined.

    The runs make many large buckets of much the same sets, so buckets with the same main class
    are taken together.  Sets outside that class are first compared with its hubs, the sets
    with most links, for as long as that at least halves their number.  Those left are compared
    with all sets of the buckets, block by block."""
    half = PART // 2
    block = lambda seed, blocks: F.pmod(F.xxhash64("set_id", F.lit(seed)), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    before = None
    while True:
        members = checkpointed(_classed(large, classes), tasks)
        sizes = members.groupBy("path", "class_id").agg(F.count("*").alias("size"))
        main = sizes.groupBy("path").agg(F.max_by("class_id", F.struct("size", "class_id")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
        together = checkpointed(members.join(main, "path").select(F.col("main").alias("path"), "set_id", "class_id").distinct(), tasks)
        apart = together.where("class_id != path").select("path", "set_id")
        counts = apart.groupBy("path").agg(F.ceil(F.count("*") / half).alias("blocks"))
        apart = checkpointed(apart.join(counts, "path"), tasks)
        left = apart.count()
        if not left:
            return links, classes
        if before is None or left <= before / 2:
            degree = links.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("links"))
            hubs = together.join(degree, "set_id").groupBy("path", block(3, F.lit(half)).alias("share")).agg(F.max_by("set_id", F.struct("links", "set_id")).alias("set_id"))
            dealt = apart.select("path", block(4, F.col("blocks")).alias("part"), "set_id")
            others = hubs.join(counts, "path").select("path", every(F.col("blocks")).alias("part"), "set_id")
            last = False
        else:
            whole = F.ceil(F.col("n") / half)
            sizes = together.groupBy("path").agg(F.count("*").alias("n"))
            sized = apart.join(sizes, "path")
            dealt = sized.withColumn("own", block(4, F.col("blocks"))).select("path", "own", "set_id", whole.alias("whole"), every(whole).alias("other"))
            dealt = dealt.select("path", (F.col("own") * F.col("whole") + F.col("other")).alias("part"), "set_id")
            others = together.join(sizes, "path").join(counts, "path").withColumn("other", block(5, whole)).select("path", "other", "set_id", whole.alias("whole"), every(F.col("blocks")).alias("own"))
            others = others.select("path", (F.col("own") * F.col("whole") + F.col("other")).alias("part"), "set_id")
            last = True
        compared = dealt.unionByName(others).join(sets, "set_id").select("path", "part", "set_id", "values")
        links, classes = linked(checkpointed(candidate_links(compared, threshold), tasks), shingled, threshold, links, classes, tasks)
        if last:
            return links, classes
        before = left


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the Jaccard similarity is ``threshold`` or more, for each of the ``sets`` at
    ``left`` (rows) with each at ``right`` (columns)."""
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(left), len(right)), np.float32)
    # Shingles of many sets are counted by matrix products, those of a few set by set.
    often = counts > max(1, len(sets) // 16)
    many, place = often[names], np.cumsum(often) - 1
    many_rows, many_places, width = rows[many], place[names[many]], 2048
    for first in range(0, int(often.sum()), width):
        here = (many_places >= first) & (many_places < first + width)
        holds = np.zeros((len(sets), min(width, int(often.sum()) - first)), np.float32)
        holds[many_rows[here], many_places[here] - first] = 1
        common += holds[left] @ holds[right].T
    few = ((counts > 1) & ~often)[names]
    if few.any():
        few_rows, few_names, own = rows[few], names[few], np.zeros(len(counts), bool)
        starts = np.searchsorted(few_rows, np.arange(len(sets) + 1))
        for i, row in enumerate(left):
            mine = few_names[starts[row] : starts[row + 1]]
            own[mine] = True
            common[i] += np.bincount(few_rows[own[few_names]], minlength=len(sets))[right]
            own[mine] = False
    return common / (sizes[left][:, None] + sizes[right] - common.astype(float)) >= threshold


def link_counts(classes: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """set_id and links for the sets in ``classes`` (set_id, class_id, texts): how many texts
    the similar sets of its class have.

    Every two blocks of a class meet in one task, which compares all their whole sets and
    returns only the counts.  So each pair is checked, but none is written out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _groups(batches, "class_id", "low", "high"):
            ids, texts, block, low, high = (table[c].to_numpy() for c in ("set_id", "texts", "block", "low", "high"))
            links = np.zeros(len(ids), np.int64)
            for a, b in zip(edges[:-1], edges[1:]):
                left, right = np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])
                if len(left) and len(right):
                    similar = _similar([_unpacked(x) for x in table["shingles"][a:b]], left, right, threshold)
                    if low[a] == high[a]:
                        np.fill_diagonal(similar, False)
                    else:
                        links[a + right] = texts[a + left] @ similar
                    links[a + left] = similar @ texts[a + right]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["set_id", "links"])

    sized = classes.join(shingled.select("set_id", F.length("shingles").alias("bytes")), "set_id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES))
    members = classes.join(sized.groupBy("class_id").agg(blocks.alias("blocks")), "class_id").join(shingled, "set_id")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    met = members.select("class_id", "set_id", "texts", "shingles", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = met.select("class_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "texts", "shingles")
    keys = ["class_id", "low", "high"]
    found = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "set_id long, links long")
    return found.groupBy("set_id").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The class of each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns ``doc_id``, ``row_key`` (a hash of doc_id and text), ``class_id`` (the smallest
    doc_id of its class), ``kept`` and ``links``: how many other texts of its class have a
    similarity of ``threshold`` or more with the row's text.  One text of each class is kept,
    that of ``class_id``; rows that repeat both its doc_id and its text are kept too.

    Rows with the same text count as one text, so copies add no links.  Words are parted
    by ASCII white space and compared without ASCII case; a text of fewer than five words is
    one shingle.  Null texts and those without a word are classes of their own.  Rows that
    share a doc_id are judged each by its own text.  Rows without a doc_id come last in their
    class.  A very long text takes some 40 bytes of memory in one task for each of its own.
    """
    signed = checkpointed(signatures(docs))
    sets = signed.groupBy("s1", "s2").agg(F.min("row_key").alias("row_key"), F.min_by("values", "row_key").alias("values"), F.count_distinct("text_key").alias("texts"))
    sets = checkpointed(sets.withColumn("set_id", F.monotonically_increasing_id()))
    valued, tasks = sets.select("set_id", "values"), math.ceil(sets.count() / TASK_SETS) or 1
    compared, large = buckets(valued, threshold, recall, tasks)
    found = checkpointed(candidate_links(compared, threshold), tasks)
    named = found.select("a").union(found.select("b").where("b IS NOT NULL")).toDF("set_id")
    named = (named if large is None else named.union(large.select("set_id"))).distinct()
    shingled = checkpointed(shingle_sets(docs, checkpointed(sets.select("set_id", "row_key").join(named, "set_id"), tasks)), tasks)
    links, classes = linked(found, shingled, threshold, tasks=tasks)
    if large is not None:
        links, classes = linked_across(large, valued, shingled, threshold, links, classes, tasks)
    classes = checkpointed(classes.join(sets.select("set_id", "texts"), "set_id"), tasks)
    counted = link_counts(classes, shingled, threshold)
    known = sets.select("s1", "s2", "set_id", "texts").join(classes.select("set_id", "class_id").join(counted, "set_id"), "set_id", "left")
    known = known.withColumn("links", F.coalesce("links", F.lit(0)) + F.col("texts") - 1)
    member = signed.select("doc_id", "row_key", "s1", "s2").join(known, ["s1", "s2"])
    member = checkpointed(member.select("doc_id", "row_key", F.coalesce("class_id", "set_id").alias("class"), "links"), tasks)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    first = checkpointed(member.groupBy("class").agg(F.min(order).alias("first")), tasks)
    classed = member.join(first, "class").select(
        "doc_id", "row_key", F.col("first.doc_id").alias("class_id"), (F.col("row_key") == F.col("first.row_key")).alias("kept"), "links"
    )
    wordless = _keyed(docs).where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return classed.unionByName(wordless.select("doc_id", "row_key", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"), F.lit(0).cast("long").alias("links")))


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one text of each class, as
    :func:`near_duplicates` tells."""
    report = checkpointed(near_duplicates(docs, threshold).where("NOT kept").select(F.col("doc_id").alias("gone_id"), F.col("row_key").alias("gone_key")).distinct())
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, _row_key())
    may_go = sieve(report.select("gone_key"))(F.col(key))
    same = F.col(key) == F.col("gone.gone_key")
    same &= F.col("rows.doc_id").cast("long").eqNullSafe(F.col("gone.gone_id"))
    left = keyed.where(may_go).alias("rows").join(report.alias("gone"), same, "left_anti")
    return keyed.where(~may_go).select(*columns(docs)).union(left.select(*columns(docs)))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(load(spark, folder, "documents")).select("doc_id", "class_id", "links")
