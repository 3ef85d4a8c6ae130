"""Near-duplicate documents by MinHash with tensored banding, on word shingles.

Ordinary banding needs fresh minhashes for each hash table. Here a table's key combines
one of the ``SIDE`` values of a left collection with one of a right collection, so
``SIDE ** 2`` tables need only ``2 * SIDE`` values, and two documents share a table as
soon as they agree on one value of each side.

Documents with equal shingle sets form a class, and only classes go into the tables. In
each bucket, every class is compared on its full shingle set with the ``HUBS`` members
that meet the most others; in a bucket of up to ``HUBS + 1`` that is every pair. A family
of near copies is held together by its least edited members, and these are the hubs.
Where a larger bucket is still in several groups after that, a join on the rarest shingles
of its classes finds every pair that can be similar enough, so no link in it is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.hashing import scrambled, shingle_sets
from loglex.llm.tables import saved

#: Values on each side, and minhashes in each value. Two sets with a similarity of 0.8
#: share a table with probability (1 - (1 - 0.8 ** 2) ** 7) ** 2, about 0.998.
SIDE = 7
MINHASHES = 2
HUBS = 8

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, size=(2 * SIDE * MINHASHES, 2), dtype=np.uint64) | np.uint64(1)


def minhash_values(shingles: np.ndarray) -> np.ndarray:
    """The left and right values of a non-empty set, each hashed from ``MINHASHES`` minima."""
    lowest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        permuted = (shingles[k : k + 4096] ^ _SEEDS[:, :1]) * _SEEDS[:, 1:]
        np.minimum(lowest, permuted.min(axis=1), out=lowest)
    lowest = lowest.reshape(-1, MINHASHES)
    value = lowest[:, 0]
    for k in range(1, MINHASHES):
        value = scrambled(value) + lowest[:, k]
    return scrambled(value)


def _long(values) -> np.ndarray:
    return np.asarray(values, dtype=np.uint64).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    flat = _long(np.concatenate(values)) if values else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def shingle_signatures(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole shingle set, and the minhash values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixes, values = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                sums.append(s.sum(dtype=np.uint64))
                mixes.append(scrambled(s ^ np.uint64(width)).sum(dtype=np.uint64))
                values.append(minhash_values(s) if len(s) else np.zeros(0, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(_long(sums)), pa.array(_long(mixes)), _lists(values)],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "minhashes"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_sum long, set_mix long, minhashes array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def class_shingles(texts: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each class: class_id, shingles (sorted hashes).

    ``texts`` has class_id, set_sum and text. A text counts if it has the set of its
    class: texts that only share a doc_id with it fall out.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), width))
            right = _long([s.sum(dtype=np.uint64) for s in found]) == batch.column("set_sum").to_numpy()
            found = [s for s, keep in zip(found, right, strict=True) if keep]
            yield pa.RecordBatch.from_arrays([batch.column("class_id").filter(pa.array(right)), _lists(found)], names=["class_id", "shingles"])

    found = texts.select("class_id", "set_sum", "text").mapInArrow(sets, "class_id long, shingles array<long>")
    return found.groupBy("class_id").agg(F.any_value("shingles").alias("shingles"))


def shared_tables(classes: DataFrame) -> DataFrame:
    """Every class in every bucket with company: key, class_id, n_shingles, members, reach.

    members is the size of the bucket, and reach the sum of these over the class's buckets.
    """
    left, right = F.slice("minhashes", 1, SIDE), F.slice("minhashes", SIDE + 1, SIDE)
    keys = (
        classes.select("class_id", "n_shingles", F.posexplode(left).alias("i", "x"), right.alias("ys"))
        .select("class_id", "n_shingles", "i", "x", F.posexplode("ys").alias("j", "y"))
        .select("class_id", "n_shingles", F.xxhash64("i", "j", "x", "y").alias("key"))
    )
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(keys.join(shared, "key"), "shared-tables")
    return members.join(members.groupBy("class_id").agg(F.sum("members").alias("reach")), "class_id")


def hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of all classes and the ``HUBS`` members of their buckets with the largest
    reach, if their sizes allow a similarity of ``percent`` %."""
    first = Window.partitionBy("key").orderBy(F.desc("reach"), "class_id")
    best = members.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= HUBS)
    best = best.select("key", F.col("class_id").alias("hub"), F.col("n_shingles").alias("hub_shingles"))
    small, large = F.least("n_shingles", "hub_shingles"), F.greatest("n_shingles", "hub_shingles")
    return (
        members.join(best, "key")
        .where((F.col("class_id") != F.col("hub")) & (100 * small >= percent * large))
        .select(F.least("class_id", "hub").alias("a"), F.greatest("class_id", "hub").alias("b"))
        .distinct()
    )


def classes_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The classes of large buckets whose members are still in several groups by ``roots``
    (node, root): class_id, root and asks.

    A class asks if one of its buckets holds more of another group. Of two classes that
    share a bucket and are in different groups, at least one asks.
    """
    large = (
        members.where(F.col("members") > HUBS + 1)
        .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("key", "class_id", F.coalesce("root", "class_id").alias("root"))
    )
    groups = large.groupBy("key", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("key").agg(F.count("*").alias("groups"), F.max(F.struct("n", "root")).alias("largest"))
    asks = F.bool_or(F.col("root") != F.col("largest.root"))
    return large.join(largest.where("groups > 1"), "key").groupBy("class_id", "root").agg(asks.alias("asks"))


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of which two sets with ``percent`` % in common share at least one.

    With all sets in one order, rarest shingles first, two similar sets share a shingle
    near the start of both: after their first common shingle, enough of each must be left
    for the overlap they need. ``sets`` has class_id, shingles and any others; the result has
    a row per shingle with n (the set's size) and left (how many are left from this one on).
    """
    others = [c for c in sets.columns if c != "shingles"]
    shingles = sets.select(*others, F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("class_id").orderBy("frequency", "shingle")
    left = F.col("n") - F.row_number().over(rarest_first) + 1
    return saved(
        shingles.join(shared, "shingle")
        .withColumn("left", left)
        .where((100 * F.col("left") >= percent * F.col("n")) & (F.col("frequency") > 1)),
        "rare-shingles",
    )


def with_near_copy(asking: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The class_id of every class of ``asking`` that is ``percent`` % like another one of ``sets``.

    Full sets are compared where two classes meet on one of their first shingles. The join
    ends a class's search at its first near copy, and writes no pairs.
    """
    first = first_shingles(sets.join(asking.select("class_id", F.lit(True).alias("asks")), "class_id", "left"), percent)
    asked = first.where("asks")
    met = first.join(asked.select("shingle").distinct(), "shingle", "left_semi")
    x, y = asked.join(sets, "class_id").alias("x"), met.join(sets, "class_id").alias("y")
    both = F.col("x.n") + F.col("y.n")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * both
    alike = (100 + percent) * F.size(F.array_intersect("x.shingles", "y.shingles")) >= percent * both
    another = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class_id") != F.col("y.class_id"))
    return x.join(y, another & enough & alike, "left_semi").select("class_id").distinct()


def rare_shingle_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of an asking class and one of another group that can reach ``percent`` %."""
    first = first_shingles(apart.join(sets, "class_id"), percent)
    asking, other = first.where("asks").alias("x"), first.alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    return (
        asking.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & enough)
        .select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b"))
        .distinct()
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` % of their union in common."""
    one = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): node, root.

    Every round a node takes the smallest root among itself and its neighbours, then
    that root's own root. It ends when no link joins two roots.
    """
    ways = saved(links.union(links.select("b", "a")), "links")
    nearest = ways.groupBy("a").agg(F.min("b").alias("b"))
    roots = saved(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = ways.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("best"))
        better = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "best").alias("next"))
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = saved(better.join(up, "next").select("node", F.least("next", "top").alias("new"), "root"), "roots")
        roots = moved.select("node", F.col("new").alias("root"))
        if moved.where("new != root").isEmpty():
            return roots


def links_of_groups(links: DataFrame, apart: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of groups that ``links`` between classes join."""
    of_a, of_b = (apart.select(F.col("class_id").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
    return links.join(of_a, "a").join(of_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicates among ``documents`` (doc_id, text; other columns are ignored).

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` % of their union in common. Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id that links lead to) and kept (doc_id is
    component_id). Texts without words, and nulls, are linked with nothing. Rows that
    repeat a doc_id are compared by their own texts. Rows without a doc_id join the
    group of rows with the same shingles; in one without any doc_id they stay.
    """
    signed = saved(shingle_signatures(documents, width), "signatures")
    identity = ["n_shingles", "set_sum", "set_mix"]
    classes = saved(
        signed.where("n_shingles > 0")
        .groupBy(*identity)
        .agg(F.min("doc_id").alias("first_id"), F.any_value("minhashes").alias("minhashes"))
        .withColumn("class_id", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    members = saved(shared_tables(classes.where("first_id IS NOT NULL")), "bucket-members")
    pairs = saved(hub_pairs(members, percent), "candidate-pairs")
    crowded = members.where(F.col("members") > HUBS + 1).select("class_id")
    needed = crowded.union(pairs.select("a")).union(pairs.select("b")).distinct()
    firsts = classes.join(needed, "class_id").select("class_id", "set_sum", F.col("first_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(firsts, "doc_id")
    sets = saved(class_shingles(texts, width), "shingle-sets")
    links = saved(similar_pairs(pairs, sets, percent), "near-links")
    groups = connected(links)
    apart = saved(classes_apart(members, groups), "classes-apart")
    rest = similar_pairs(rare_shingle_pairs(apart, sets, percent), sets, percent)
    merged = connected(links_of_groups(rest, apart)).select(F.col("node").alias("group"), F.col("root").alias("top"))
    rooted = (
        classes.join(groups, F.col("class_id") == F.col("node"), "left")
        .withColumn("group", F.coalesce("root", "class_id"))
        .join(merged, "group", "left")
        .select(*identity, "first_id", F.coalesce("top", "group").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select(*identity, "component_id")
    return signed.join(components, identity, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
