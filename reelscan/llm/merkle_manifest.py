"""A manifest of a corpus as a hash tree, with a proof for every document.

Documents are leaves, in order within the tree of their language; eight
neighbours at a time are hashed into a node of the next level, up to the
language's root, and the languages' roots form a tree of their own. Whoever
knows the root alone can check any single document by its proof: the digests
that stand beside it on its way up.

Proofs grow by pointer jumping: a node first knows the digests beside it and
its parent. Joined with the nodes it points to, it takes over their digests and
their pointers, so that each join doubles the distance covered. Eight leaves
share everything above their own run, so one row stands for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscan.llm.tables import stored

FANOUT = 8
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars")

# Nodes that meet one ancestor in a single task of a join; more are dealt over several.
NODES_PER_KEY = 4096


def hashed(parts: Column) -> Column:
    """Hash of an array of digests, taken together as text."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(text: str = "text") -> Column:
    """Hash of a document's fields, each with its length in bytes before it, or a dash for null."""
    fields = [F.col(name).cast("string") for name in (*LEAF_FIELDS, text)]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf and the digests before and after it on every level."""
    return F.aggregate(proof, F.col(leaf), lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    return hashed(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def _steps(children: str) -> Column:
    """The children's places, each with the digests before and after it."""
    digests = F.transform(children, lambda c: c["digest"])
    part = lambda start, length: F.array_join(F.slice(digests, start, length), "")
    step = lambda i: F.struct(part(F.lit(1), i).alias("before"), part(i + 2, F.size(children)).alias("after"))
    return F.transform(children, lambda c, i: F.struct(c["place"].alias("place"), c["row"].alias("row"), step(i).alias("step")))


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, from 0, and the tree's ``size``, by counting the ranges of a sorted table."""
    ordered = stored(leaves.orderBy("tree", "rank", "digest").withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33).alias("part")
    ranges = ordered.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(of_tree.orderBy("part")) - F.col("n")
    ranges = stored(ranges.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(of_tree).alias("size")), "leaf-ranges")
    return ordered.withColumn("part", part).join(ranges, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """(tree, place, size, children, digest): runs of neighbouring nodes; ``size`` counts the nodes below. A lone node stays as it is."""
    child = F.struct("place", "digest", "row")
    runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("up")).agg(F.array_sort(F.collect_list(child)).alias("children"))
    digest = F.when(F.col("size") == 1, F.col("children")[0]["digest"]).otherwise(hashed(F.transform("children", lambda c: c["digest"])))
    return runs.select("tree", F.col("up").alias("place"), "size", "children", digest.alias("digest"))


def _jump(nodes: DataFrame, distance: int) -> DataFrame:
    """Join every node with the one that it points to, ``distance`` levels above, and let it point twice as far."""
    below = FANOUT**distance
    group = F.floor(F.col("place") / NODES_PER_KEY)
    reached = F.sequence(F.floor(F.col("place") * below / NODES_PER_KEY), F.floor((F.col("place") * below + below - 1) / NODES_PER_KEY))
    above = nodes.where(F.col("level") > distance).select(
        "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("up"), F.col("steps").alias("further"), F.explode(reached).alias("group")
    )
    pointing = nodes.withColumn("up", F.floor(F.col("place") / below)).withColumn("group", group)
    joined = pointing.join(above, ["tree", "level", "up", "group"], "left")
    steps = F.concat("steps", F.coalesce("further", F.array().cast(nodes.schema["steps"].dataType)))
    return joined.select("tree", "level", "place", steps.alias("steps"))


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs of leaves (tree, place, size, children, steps above them), and every tree's (tree, size, digest)."""
    runs = stored(_parents(_placed(leaves)), "leaf-runs")
    nothing = F.lit(None).cast("string").alias("row")
    upper = lambda table: table.select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "digest", nothing)
    level, nodes, below = 1, [], upper(runs)
    roots = [below.where("size = 1")]
    while not (below := below.where("size > 1")).isEmpty():
        parents = stored(_parents(below), "nodes")
        children = parents.select("tree", F.explode(_steps("children")).alias("c"))
        nodes.append(children.select("tree", F.lit(level).alias("level"), "c.place", F.array("c.step").alias("steps")))
        level, below = level + 1, upper(parents)
        roots.append(below.where("size = 1"))
    tops = reduce(DataFrame.unionByName, roots).select("tree", "digest")
    tops = tops.join(runs.groupBy("tree").agg(F.first("size").alias("size")), "tree")
    if not nodes:
        return runs.withColumn("steps", F.expr("CAST(array() AS array<struct<before:string,after:string>>)")), tops
    linked, distance = reduce(DataFrame.unionByName, nodes), 1
    while distance < level - 1:
        linked, distance = stored(_jump(linked, distance), "pointers"), 2 * distance
    return runs.join(linked.where("level = 1").drop("level"), ["tree", "place"], "left").withColumn(
        "steps", F.coalesce("steps", F.array().cast(linked.schema["steps"].dataType))
    ), tops


def prove(leaves: DataFrame) -> DataFrame:
    """(row, digest, subroot, root, proof) of every leaf.

    ``leaves`` needs ``tree`` (string; trees are ordered by it), ``rank`` (the
    order within a tree; ties go by digest), ``digest`` and ``row``, which is
    passed on. ``proof`` lists the digests before and after the leaf's node on
    every level, from its own run to the root.
    """
    runs, tops = _proofs(leaves)
    tops = stored(tops, "subroots")
    of_trees = tops.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree", "size", "digest").alias("row"))
    above, root = _proofs(of_trees)
    root = root.select(F.col("digest").alias("root"), F.lit("").alias("top"))
    above = _opened(above.withColumnRenamed("tree", "top").join(root, "top"), "root")
    # One row for each group of runs, so that a large tree's runs meet its subroot in many tasks.
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("row.size") / NODES_PER_KEY))).alias("group")
    above = above.select("row.tree", F.col("row.digest").alias("subroot"), "root", F.col("proof").alias("further"), groups)
    placed = runs.withColumn("group", F.floor(F.col("place") / NODES_PER_KEY)).join(above, ["tree", "group"])
    return _opened(placed.withColumn("steps", F.concat("steps", "further")), "subroot", "root")


def _opened(runs: DataFrame, *kept: str) -> DataFrame:
    """The leaves of each run, with their own step before those of the run."""
    digest = F.transform("children", lambda c: c["digest"])
    each = runs.select("size", "steps", *kept, F.posexplode(F.arrays_zip(_steps("children").alias("c"), digest.alias("digest"))).alias("i", "leaf"))
    own = F.when(F.col("size") > 1, F.concat(F.array("leaf.c.step"), "steps")).otherwise(F.col("steps"))
    return each.select("leaf.c.row", "leaf.digest", *kept, own.alias("proof"))


def _tree() -> Column:
    """The language as a text that is never null; null comes before all others."""
    return F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))


def dataset_manifest(documents: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) of every document, and what ``more`` computes from it.

    ``documents`` needs doc_id, source, lang, n_chars and text; other columns
    are ignored. Any field may be null or empty. Documents are ordered by
    doc_id, null first; repeated rows are leaves of their own, side by side.
    An empty table has an empty manifest.
    """
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *more)
    leaves = documents.select(_tree().alias("tree"), F.col("doc_id").alias("rank"), leaf_digest().alias("digest"), row.alias("row"))
    return prove(stored(leaves, "leaves")).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def verify_copies(documents: DataFrame) -> DataFrame:
    """Check the text that a copy of each document has, in column ``received``, against the root.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified):
    ``folded_root`` is the root that follows from the received text and the
    document's proof, and the copy is verified if it equals the true root.
    """
    proofs = dataset_manifest(documents, leaf_digest("received").alias("received"))
    checked = proofs.withColumn("folded_root", folded_root("received"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
