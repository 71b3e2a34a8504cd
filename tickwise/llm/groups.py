"""Groups of alike items from a hash join, with DataFrame operations only.

A bucket holds items that share a signature band, so any two of its items may be
alike. Comparing all pairs of a large bucket would grow with its square. Items
are compared with one hub of each bucket first: the item that meets most others
in all its buckets, which in a family of edited copies is the original. Where
this leaves several groups in a bucket, up to ``FEW`` items on either side are
compared in full, and the items of larger buckets are searched by their rare
parts, which finds every alike pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rare_parts import BITMAP, SLACK, can_be_alike
from tickwise.llm.store import discard, shuffles_dropped, stored

#: A bucket with up to so many items in the group of its hub, and outside it, is compared in full.
FEW = 8


def components(links: DataFrame) -> DataFrame:
    """Connected groups: for every linked node but the roots its root, the
    least node of its group.

    ``links`` has node columns a and b. In turn, every node ties its larger
    neighbours, then its smaller ones, to the least node it knows, until every
    node has one link, to a root. Every step is a join and an aggregation over all links.
    """
    edges, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), []
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.union(least).distinct(), "group_edges")
        discard(*before)
        before = [edges]
        ends = edges.select("node", F.lit(1).alias("links"), F.lit(0).alias("is_root")).union(edges.select("root", F.lit(0), F.lit(1)))
        with shuffles_dropped(links.sparkSession):
            if ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("is_root").alias("is_root")).where("links + is_root > 1").isEmpty():
                return edges


def bucket_members(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (bucket, node and others) that share their bucket, with its size."""
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket_sizes")
    shared = stored(members.join(sizes, "bucket"), "bucket_members")
    discard(sizes)
    return shared


def bucket_hubs(members: DataFrame) -> DataFrame:
    """The item of each bucket that meets most others in all its buckets."""
    meets = members.groupBy("node").agg(F.sum("size").alias("meets"))
    hubs = members.join(meets, "node").groupBy("bucket").agg(F.max(F.struct("meets", "node", "sketch")).alias("hub"))
    return hubs.select("bucket", F.col("hub.node").alias("hub"), F.col("hub.sketch").alias("hub_sketch"))


def ordered_pairs(met: DataFrame, node: str, other: str) -> DataFrame:
    """Different pairs (a, b) with the lesser node first."""
    return met.select(F.least(node, other).alias("a"), F.greatest(node, other).alias("b")).distinct()


def split_buckets(members: DataFrame, hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets that hold pairs of different groups without the hub.

    outside marks those that are not in the hub's group, and rest counts them.
    """
    labelled = members.where("size > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = hubs.join(roots.toDF("hub", "main"), "hub", "left").select("bucket", "hub", F.coalesce("main", "hub").alias("main"))
    labelled = labelled.join(main, "bucket").withColumn("outside", F.col("root") != F.col("main"))
    rest = labelled.where("outside").groupBy("bucket").agg(F.count("*").alias("rest"))
    return labelled.join(rest, "bucket").drop("main")


def pairs_in_full(split: DataFrame, promising: Callable[[Column, Column], Column]) -> DataFrame:
    """Promising pairs of different groups in one bucket, but for those with its hub."""
    split = split.where("node != hub").select("bucket", "node", "root", "sketch", "outside")
    others = split.where("outside").select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "sketch")])
    met = split.join(others, "bucket").where((F.col("root") != F.col("other_root")) & promising(F.col("sketch"), F.col("other_sketch")))
    return ordered_pairs(met, "node", "other_node")


def pairs_by_parts(parts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of nodes in different groups that share a rare part and can reach the threshold.

    What two sets have in common lies behind the first part that they share, so
    the rest of either set from there on bounds it, and so do their bitmaps. Members of a part's largest
    group are met by the others only.
    """
    groups = parts.groupBy("part", "root").agg(F.count("*").alias("n")).groupBy("part").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups"))
    split = stored(parts.join(groups.where("groups > 1").select("part", "main"), "part"), "split_parts")
    others = split.where("root != main").select("part", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "weight", "rest", "least", *BITMAP)])
    enough = F.least("rest", "other_rest") >= (1 - SLACK) * threshold / (1 + threshold) * (F.col("weight") + F.col("other_weight"))
    met = split.join(others, "part").where((F.col("root") != F.col("other_root")) & ((F.col("root") == F.col("main")) | (F.col("node") < F.col("other_node"))) & enough & can_be_alike(threshold))
    pairs = stored(ordered_pairs(met, "node", "other_node"), "pairs_by_parts")
    discard(split)
    return pairs


def alike_groups(members: DataFrame, alike: Callable[[DataFrame], DataFrame], promising: Callable[[Column, Column], Column], rare: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """Groups of nodes that a chain of alike pairs connects.

    ``members`` comes from :func:`bucket_members` and has the columns bucket and
    node (whole numbers), each pair once, size, and sketch, a small summary of the node. ``promising`` tells from two
    sketches whether their nodes can be alike, so that hopeless pairs end in the
    join that finds them. ``alike`` keeps those rows of a table of pairs (a, b)
    that are alike, which takes a similarity of ``threshold``. ``rare`` gives the
    rare parts of a table of nodes, see :func:`tickwise.llm.rare_parts.rare_parts`.
    Returns node and root for every node with an alike one; root is the least node
    of the group.
    """
    hubs = stored(bucket_hubs(members), "bucket_hubs")
    met = members.join(hubs, "bucket").where((F.col("node") != F.col("hub")) & promising(F.col("sketch"), F.col("hub_sketch")))
    links = stored(alike(ordered_pairs(met, "node", "hub")), "links")
    roots = components(links)
    split = stored(split_buckets(members, hubs.select("bucket", "hub"), roots), "split_buckets")
    discard(links, hubs)
    large = F.greatest(F.col("rest"), F.col("size") - F.col("rest")) > FEW
    pairs = pairs_in_full(split.where(~large), promising)
    nodes = stored(split.where(large).groupBy("node").agg(F.first("root").alias("root"), F.first("sketch").alias("sketch")), "unsearched")
    used = [split, nodes]
    if not nodes.isEmpty():
        met = pairs_by_parts(rare(nodes.select("node")).join(nodes.select("node", "root"), "node"), threshold)
        of_a, of_b = (nodes.select(F.col("node").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
        used.append(met)
        by_parts = met.join(of_a, "a").join(of_b, "b").where(promising(F.col("sketch_a"), F.col("sketch_b")))
        pairs = pairs.union(by_parts.select("a", "b")).distinct()
    found = stored(alike(pairs), "links")
    if not found.isEmpty():
        used.append(roots)
        roots = components(roots.toDF("a", "b").union(found))
    discard(*used, found)
    return roots
