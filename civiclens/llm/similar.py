"""Classes of similar items that share buckets.

Items that are alike share a bucket with high probability, and no link between
two members of a bucket is lost. Members that are in one class already need no
comparison, so a large group of copies costs little.

``classes_of_sets`` takes items as sets of shingles and compares a block of them
in one task. ``similar_classes`` takes any condition on pairs of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.operators.components import connected_components
from civiclens.operators.groups import join_group_values
from civiclens.session import cut_lineage

#: Members of a bucket that one task compares at once.
BLOCK = 500
#: Members that all blocks of a large bucket share, so that its copies join across them.
SHARED_MEMBERS = 4
#: Bins of a set's sketch, a power of two.
BINS = 256
#: Pairs of sketches that are compared at once.
PAIRS_AT_ONCE = 2048

# The search by pairs:
#: Classes of a bucket that are compared with the same one of them in a look.
CLASSES_PER_PART = 8
#: Looks at all buckets with one member of each class, before the classes that remain are compared member by member.
LOOKS = 2
#: So many members apart from the largest class are compared with the whole bucket at the second look, and four times as many at each later one.
FEW_APART = 4
#: Hubs of the largest class at the second look; each later one takes twice as many.
HUBS = 8

#: Ids that are broadcast at most, about 25 MB, whatever the size of the input; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def small_side(ids: DataFrame, n: int | None = None) -> DataFrame:
    """``ids`` marked for a broadcast if they are few enough. ``n`` tells how
    many there are where a row holds several; else rows are counted."""
    return F.broadcast(ids) if (ids.count() if n is None else n) <= BROADCAST_ROWS else ids


def _ties(names: list, first: np.ndarray, main: object, sets: list[np.ndarray], weights: list[np.ndarray] | None, similarity: float) -> list[tuple]:
    """Pairs of names that links between sets tie together; sets of one name are
    in one class already.

    The sets marked in ``first`` are compared with all others, except for those
    of the class ``main``: two of them need no comparison. Without a ``main``, it
    is the class that is the largest when all others are done.
    """
    codes: dict = {}
    label = np.array([codes.setdefault(name, len(codes)) for name in names])
    sizes, n = np.array([len(x) for x in sets]), len(sets)
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], np.repeat(np.arange(n), sizes)[order]
    if weights is not None:
        weight, total = np.concatenate(weights)[order], np.array([x.sum() for x in weights])
    fixed, waiting, ties = codes.get(main, -1), first.copy(), []
    while True:
        largest = fixed if main is not None else np.bincount(label).argmax()
        left = np.flatnonzero(waiting & (label != largest))
        if not len(left):
            return ties
        i = left[0]
        waiting[i] = False
        begin, end = np.searchsorted(joined, sets[i]), np.searchsorted(joined, sets[i], "right")
        found = end - begin
        at = np.repeat(begin - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(owner[at], minlength=n)
        near = shared / np.maximum(1, sizes[i] + sizes - shared) >= similarity
        if weights is not None:
            shared = np.bincount(owner[at], np.minimum(weight[at], np.repeat(weights[i], found)), n)
            near |= shared / (total[i] + total - shared) >= similarity
        others, where = np.unique(label[near], return_index=True)
        if len(others) > 1:
            ties += [(names[i], names[k]) for k in np.flatnonzero(near)[where] if label[k] != label[i]]
            label[np.isin(label, others)] = largest if largest in others else label[i]


def _linked(blocks: DataFrame, sets: DataFrame, similarity: float, weights: np.ndarray | None) -> DataFrame:
    """Links (a, b) between the names of different classes, from blocks (bucket,
    part, id, name, first, main) whose members are compared in one task."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ties() -> list[tuple]:
            names, first, mains, shingles, levels = zip(*rows)
            weight = None if weights is None else [weights[np.frombuffer(x, np.uint8)] for x in levels]
            return _ties(names, np.array(first), mains[0], [np.frombuffer(x, np.uint64) for x in shingles], weight, similarity)

        block, rows, found = None, [], []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("bucket", "part", "name", "first", "main", "shingles", "levels")]
            for bucket, part, *row in zip(*columns):
                if (bucket, part) != block:
                    found += ties() if rows else []
                    block, rows = (bucket, part), []
                rows.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, batch.column("name").type) for x in zip(*found)], names=["a", "b"])
                found = []
        found = ties() if rows else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, batch.column("name").type) for x in zip(*found)], names=["a", "b"])

    kind = blocks.schema["name"].dataType.simpleString()
    rows = blocks.join(sets, "id").drop("id").repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return rows.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def classes_of_sets(members: DataFrame, sets: DataFrame, similarity: float, weights: np.ndarray | None = None) -> DataFrame:
    """(id, class_id) of all items that are linked to another one.

    ``members`` has bucket and id, with no bucket of one member. ``sets`` has id,
    shingles (sorted 64-bit numbers) and levels (a byte for each shingle, which
    names its weight in ``weights``; null without weights). Two members of a
    bucket are linked if their Jaccard similarity, plain or weighted, is
    ``similarity`` or more.

    Each bucket is compared in blocks of ``BLOCK`` members. Where a larger one
    still holds several classes, all members apart from its main class are
    compared with every member. So the work grows with the members, times those
    that stay apart in a large bucket.
    """
    # Buckets with the same members need one comparison.
    alike = members.groupBy("bucket").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members{i}") for i in range(2)],
                                          F.array(*[F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(SHARED_MEMBERS)]).alias("shared"))
    buckets = cut_lineage(alike.groupBy("n", "members0", "members1").agg(F.min_by(F.struct("bucket", "shared"), "bucket").alias("x")).select("x.*", "n"), "buckets")
    members = cut_lineage(join_group_values(members, buckets.drop("shared"), "bucket", "n", members.count()), "bucket_members")
    parts = F.ceil(F.col("n") / BLOCK)
    large = buckets.where(F.col("n") > BLOCK)
    blocks = members.select("bucket", F.pmod(F.xxhash64("id", "bucket"), parts).alias("part"), "id").unionByName(
        large.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.array_distinct("shared").alias("ids"))
        .select("bucket", "part", F.explode("ids").alias("id"))).distinct()
    kind = members.schema["id"].dataType
    blocks = blocks.select("*", F.col("id").alias("name"), F.lit(True).alias("first"), F.lit(None).cast(kind).alias("main"))
    classes = cut_lineage(connected_components(cut_lineage(_linked(blocks, sets, similarity, weights), "links")), "classes")
    named = members.where(F.col("n") > BLOCK)
    if named.isEmpty():
        return classes
    named = cut_lineage(named.join(classes, "id", "left").withColumn("name", F.coalesce("class_id", "id")).drop("class_id"), "large_buckets")
    mains = _main_classes(named)
    if mains.isEmpty():
        return classes
    blocks = _blocks_apart(named, mains)
    found = cut_lineage(_linked(blocks, sets, similarity, weights), "links")
    return classes if found.isEmpty() else _joined_classes(classes, found)


def _main_classes(named: DataFrame) -> DataFrame:
    """The largest class of each bucket that holds several, as main, and how many
    members are apart from it. Of buckets with the same members only one is kept."""
    members = [f"members{i}" for i in range(2)]
    mains = named.groupBy("bucket", "n", "name").agg(F.count("*").alias("size"), *[F.bit_xor(F.xxhash64("id", F.lit(i))).alias(x) for i, x in enumerate(members)])
    mains = mains.groupBy("bucket", "n").agg(F.max_by("name", "size").alias("main"), (F.col("n") - F.max("size")).alias("apart"), *[F.bit_xor(x).alias(x) for x in members])
    mains = mains.where("apart > 0").groupBy("n", *members).agg(F.min_by(F.struct("bucket", "main", "apart"), "bucket").alias("x"))
    return cut_lineage(mains.select("x.*", "n"), "main_classes")


def _blocks_apart(named: DataFrame, mains: DataFrame) -> DataFrame:
    """Blocks in which all members apart from their bucket's main class meet every
    member. A task gets some of the former and some of the latter; every two such parts meet."""
    parts = F.ceil(F.col("n") / BLOCK)
    own = lambda n: F.pmod(F.xxhash64("id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    named = named.drop("n").join(small_side(mains), "bucket").withColumns({"parts": parts, "apart": F.ceil(F.col("apart") / BLOCK)})
    is_apart = F.col("name") != F.col("main")
    apart = named.where(is_apart & (F.col("parts") > 1)).withColumn("i", own(F.col("apart"))).withColumn("j", each(F.col("parts"))).withColumn("first", F.lit(True))
    every = named.withColumn("j", own(F.col("parts"))).withColumn("i", each(F.col("apart"))).withColumn("first", is_apart & (F.col("parts") == 1))
    return apart.unionByName(every).select("bucket", (F.col("i") * F.col("parts") + F.col("j")).alias("part"), "id", "name", "first", "main")


def sketch(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How many shingles fall in each of ``BINS`` bins, and their weight. Two sets differ by no less than their sketches do."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins, weights, BINS)]).astype(np.float16)


def _may_be_alike(blocks: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, name_a, name_b) of members of different classes whose sketches allow a link."""
    most = (1 - similarity) / (1 + similarity) + 1e-3  # what two similar sets differ by, as a share of both; more for rounding

    def pairs(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.float16).astype(np.float32).reshape(-1, 2, BINS)
        total, names = sketch.sum(2), rows.column("name").to_numpy(zero_copy_only=False)
        first = np.flatnonzero(rows.column("first").to_numpy(zero_copy_only=False))
        block = np.searchsorted(starts, first, "right") - 1
        start, size = starts[block], np.diff(starts, append=rows.num_rows)[block]
        for some in np.split(np.arange(len(first)), np.flatnonzero(np.diff(np.cumsum(size) // PAIRS_AT_ONCE)) + 1):
            n = size[some]
            a, b = np.repeat(first[some], n), np.arange(n.sum()) + np.repeat(start[some] - np.cumsum(n) + n, n)
            other = names[a] != names[b]
            a, b = a[other], b[other]
            near = ~(np.abs(sketch[a] - sketch[b]).sum(2) > most * (total[a] + total[b])).all(1)  # a text too long for a sketch may be like any
            if near.any():
                ends = [rows.take(pa.array(x[near])) for x in (a, b)]
                yield pa.RecordBatch.from_arrays([x.column(name) for name in ("id", "name") for x in ends], names=["a", "b", "name_a", "name_b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (x.slice(at, 2 * BLOCK) for x in batches for at in range(0, x.num_rows, 2 * BLOCK)):
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            if rows.num_rows:
                keys = np.stack([rows.column(name).to_numpy() for name in ("bucket", "part")])
                starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
                yield from pairs(rows.slice(0, starts[-1]), starts[:-1])
                rest = rows.slice(starts[-1])  # the next batch may go on with this block
        if rest is not None:
            yield from pairs(rest, np.zeros(1, np.int64))

    kind = blocks.schema["id"].dataType.simpleString()
    rows = blocks.drop("main").join(sketches, "id")
    rows = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return rows.mapInArrow(compare, f"a {kind}, b {kind}, name_a {kind}, name_b {kind}").distinct()


def _links_of_pairs(pairs: DataFrame, ids: DataFrame, sets: DataFrame, similarity: float, weights: np.ndarray) -> DataFrame:
    """Links (a, b) between the names of those ``pairs`` (a, b, name_a, name_b) that
    are similar. Pairs of the same two parts of all ``ids`` share a task and its sets."""
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        rows, found = group.to_pylist(), []
        known = {r["id"]: (np.frombuffer(r["shingles"], np.uint64), weights[np.frombuffer(r["levels"], np.uint8)]) for r in rows}
        for row in rows:
            if not row["others"]:
                continue
            (one, weight), others = known[row["id"]], [known[x["b"]] for x in row["others"]]
            sizes, totals = np.array([len(x) for x, _ in others]), np.array([w.sum() for _, w in others])
            joined, owner = np.concatenate([x for x, _ in others]), np.repeat(np.arange(len(others)), sizes)
            at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
            same = one[at] == joined
            shared = np.bincount(owner[same], minlength=len(others))
            near = shared / (len(one) + sizes - shared) >= similarity
            shared = np.bincount(owner[same], np.minimum(weight[at], np.concatenate([w for _, w in others]))[same], len(others))
            near |= shared / (weight.sum() + totals - shared) >= similarity
            found += [(row["others"][k]["name_a"], row["others"][k]["name_b"]) for k in np.flatnonzero(near)]
        return pa.table([pa.array([x[k] for x in found], group.schema.field("id").type) for k in range(2)], names=["a", "b"])

    parts = F.lit(-(-ids.count() // BLOCK))
    pairs = pairs.withColumns({"i": F.pmod(F.xxhash64("a"), parts), "j": F.pmod(F.xxhash64("b"), parts)})
    other = F.struct("b", "name_a", "name_b")
    rows = pairs.select("i", "j", F.col("a").alias("id"), other.alias("other")).unionByName(
        pairs.select("i", "j", F.col("b").alias("id"), F.lit(None).alias("other"))).groupBy("i", "j", "id").agg(F.collect_list("other").alias("others"))
    return rows.join(sets, "id").groupBy("i", "j").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def with_links_between(classes: DataFrame, members: DataFrame, sketches_of: Callable[[DataFrame], DataFrame], sets_of: Callable[[DataFrame], DataFrame],
                       similarity: float, weights: np.ndarray) -> DataFrame:
    """``classes`` after all links between members (bucket, id, n) of one bucket
    that are in different classes so far; n is the number of the bucket's members.

    For buckets that bring many unlike items together. Members are compared by
    sketches first, which are small and miss no link; only the pairs that remain
    are compared in full. ``sketches_of`` takes ids and returns id and sketch,
    ``sets_of`` their sets as in ``classes_of_sets``.
    """
    named = members.join(small_side(classes), "id", "left").withColumn("name", F.coalesce("class_id", "id")).drop("class_id")
    named = cut_lineage(named, "named_members")
    mains = _main_classes(named)
    if mains.isEmpty():
        return classes
    blocks = cut_lineage(_blocks_apart(named, mains), "blocks_apart")
    pairs = cut_lineage(_may_be_alike(blocks, sketches_of(blocks.select("id").distinct()), similarity), "close_pairs")
    if pairs.isEmpty():
        return classes
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "close_items")
    found = cut_lineage(_links_of_pairs(pairs, ids, sets_of(ids), similarity, weights), "links")
    return classes if found.isEmpty() else _joined_classes(classes, found)


def similar_classes(members: DataFrame, alike: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, class_id) of all items that are linked to another one.

    ``members`` has bucket and id, with no bucket of one member; ``alike``
    takes pairs (a, b) and returns those that are similar. Members are compared
    with one hub of their bucket, then one member of each class with others.
    What stays apart is compared member by member, so that no link is lost.
    """
    total = members.count()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    # Each member's own part of its partners: large buckets first, then by chance. A number orders faster than a struct.
    weights = join_group_values(members, sizes, "bucket", "n", total).groupBy("id").agg(F.sum("n").alias("weight"))
    members = cut_lineage(members.join(weights, "id"), "weighted_members")
    order = F.shiftleft("weight", 20) + F.shiftrightunsigned(F.xxhash64("id"), 44)
    hubs = members.groupBy("bucket").agg(F.max_by("id", order).alias("hub"), F.count("*").alias("n"))
    pairs = join_group_values(members, cut_lineage(hubs, "hubs"), "bucket", "n", total).where("id <> hub")
    tried = cut_lineage(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    links = cut_lineage(alike(tried), "similar_pairs")
    classes = cut_lineage(connected_components(links), "classes")
    for look in range(1, LOOKS + 1):
        chance = F.xxhash64("id", F.lit(look))
        named = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
        parts = named.groupBy("bucket", "class_id").agg(F.count("*").alias("members"), F.max_by("id", chance).alias("id"))
        open_buckets = parts.groupBy("bucket").agg(F.count("*").alias("n"), F.max_by("id", "members").alias("main")).where("n > 1")
        parts = cut_lineage(join_group_values(parts, cut_lineage(open_buckets, "open_buckets"), "bucket", "n", total), "bucket_classes")
        if parts.isEmpty():
            return classes
        part = F.pmod(chance, F.ceil(F.col("n") / CLASSES_PER_PART))
        hubs = parts.groupBy("bucket", part.alias("part")).agg(F.max_by("id", F.xxhash64("id", F.lit(-look))).alias("hub"))
        near = parts.withColumn("part", part).join(hubs, ["bucket", "part"]).select(F.col("hub").alias("a"), F.col("id").alias("b"))
        pairs = parts.select(F.col("main").alias("a"), F.col("id").alias("b")).unionByName(near).where("a <> b").distinct()
        found = cut_lineage(alike(cut_lineage(pairs, "pairs")), "similar_pairs")
        if found.isEmpty():
            break
        classes = _joined_classes(classes, found)
    return _every_link(members.select("bucket", "id"), alike, classes, tried)


def _joined_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
    """``classes`` (id, class_id) after the links ``found`` (a, b) tie some of
    them together or to new items. Only the linked classes are grouped anew."""
    ends = [classes.select(F.col("id").alias(end), F.col("class_id").alias(f"class_{end}")) for end in "ab"]
    ties = found.join(ends[0], "a", "left").join(ends[1], "b", "left").select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b"))
    tied = cut_lineage(connected_components(cut_lineage(ties.distinct(), "class_ties")), "tied_classes")
    renamed = small_side(tied.select(F.col("id").alias("class_id"), F.col("class_id").alias("new_id")))
    kept = classes.join(renamed, "class_id", "left").select("id", F.coalesce("new_id", "class_id").alias("class_id"))
    return cut_lineage(kept.unionByName(tied.join(classes, "id", "left_anti")), "classes")


def _every_link(members: DataFrame, alike: Callable[[DataFrame], DataFrame], classes: DataFrame, tried: DataFrame) -> DataFrame:
    """``classes`` after all links between them that a bucket holds. Where few members
    stand apart from a bucket's largest class, they are compared with all others, and
    elsewhere first with more hubs of that class each time, which most join."""
    tried = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    look = 0
    while True:
        look += 1
        named = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
        parts = named.groupBy("bucket", "class_id").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.count("*").alias("classes"), F.max(F.struct("n", "class_id")).alias("largest"), F.sum("n").alias("n"))
        parts = parts.where("classes > 1").select("bucket", F.col("largest.class_id").alias("main"), (F.col("n") - F.col("largest.n")).alias("apart"))
        named = cut_lineage(named.join(parts, "bucket"), "open_buckets")
        if named.isEmpty():
            return classes
        settled, is_main = F.col("apart") <= FEW_APART * 4 ** (look - 1), F.col("class_id") == F.col("main")
        one_of = lambda n: F.pmod(F.xxhash64("id", F.lit(look)), F.lit(n * 2 ** (look - 1)))
        part = F.when(settled, F.col("id")).when(is_main, one_of(HUBS)).otherwise(one_of(1))
        hubs = named.where(~settled | ~is_main).groupBy("bucket", is_main.alias("is_main"), part.alias("part")).agg(
            F.min_by(F.struct(F.col("id").alias("hub"), F.col("class_id").alias("hub_class")), F.xxhash64("id", F.lit(-look))).alias("h"))
        pairs = (named.join(hubs.select("bucket", "h.*"), "bucket").where("class_id <> hub_class")
                 .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
                 .join(tried, ["a", "b"], "left_anti"))
        pairs = cut_lineage(pairs, "pairs")
        found = cut_lineage(alike(pairs), "similar_pairs")
        tried = tried.unionByName(pairs)
        if not found.isEmpty():
            known = classes.select(F.col("id").alias("a"), F.col("class_id").alias("b"))
            classes = cut_lineage(connected_components(known.unionByName(found)), "classes")
        members = named.where(~settled).select("bucket", "id")
        if members.isEmpty():
            return classes


def shared_buckets(items: DataFrame) -> DataFrame:
    """(bucket, id) of the buckets that several items share, from rows of id
    and keys (an array of bucket keys)."""
    members = items.select(F.explode_outer("keys").alias("bucket"), "id").where("bucket is not null")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return cut_lineage(members.join(shared, "bucket"), "shared_buckets")
