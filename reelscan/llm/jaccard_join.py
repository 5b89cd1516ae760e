"""Linking documents whose sets of word n-grams are similar, through a token-group matrix.

1. Documents with equal n-gram sets become one node, their smallest doc_id.
2. Minhash bands deal nodes into buckets. Each node is compared with the most
   central node of each of its buckets, the leader, and described by its
   differences: the n-grams that only one of the two has. The links found
   partition similar nodes into groups.
3. Two nodes of a bucket that share no difference are less similar to each
   other than either is to the leader, so they can't add a link. For the rest,
   the matrix holds each group's union of differences. The number that a node
   shares with it bounds what it can share with any member, and only groups
   that reach the needed overlap are opened. Their members are compared
   exactly, by the differences alone.

The bands are as many as it takes for a pair at the threshold to be missed
with a chance below ``MISS``; every link returned is exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscan.llm import rolling
from reelscan.llm.tables import free_name, keyed_texts, stored
from reelscan.operators.components import connected_components
from reelscan.operators.key_filter import with_keys_of
from reelscan.sources.tables import read_table

MISS = 1e-8
ROWS_PER_BAND = 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_sets(batch: pa.RecordBatch, words: int, text: str = "text") -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    for _, data, bounds in rolling.text_chunks(batch, text):
        data = _LOWER[data]
        start, end, of_text = rolling.word_ranges(data, bounds)
        hashes = rolling.PrefixHashes(rolling.word_codes(data, start, end))
        for low, high in zip(of_text[:-1], of_text[1:], strict=True):
            first = np.arange(low, max(high - words, low) + 1) if high > low else np.zeros(0, np.int64)
            yield np.unique(rolling.mix(hashes.of(first, np.minimum(first + words, high))))


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def _signatures(texts: DataFrame, words: int, bands: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, bands): the set's size, digest and band hashes."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**31, (bands * ROWS_PER_BAND, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, factor.shape, dtype=np.uint32)

    def smallest(grams: np.ndarray) -> np.ndarray:
        short, out = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(factor), 2**32 - 1, np.uint32)
        for i in range(0, len(short), 512):
            np.minimum(out, (short[i : i + 512] * factor + shift).min(axis=1), out=out)
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, least = [], [], []
            for grams in ngram_sets(batch, words):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                least.append(smallest(grams))
            table = np.array(least, np.uint32).reshape(len(sizes) * bands, ROWS_PER_BAND)
            hashes = np.tile(np.arange(1, bands + 1, dtype=np.uint64), len(sizes))
            for column in table.T:
                hashes = rolling.mix(hashes ^ column.astype(np.uint64)) + np.uint64(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), pa.array(hashes.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return texts.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, set_key binary, bands array<long>")


RELATIVE = "leader long, id long, linked boolean, missing int, added int, leader_size int, differences array<long>"


def _compared_with_leaders(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each (id, leader) pair with its exact verdict and the n-grams that only one of the two has.

    ``missing`` counts the leader's n-grams that the node lacks, ``added`` those that it has besides.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, lists = [], []
            for own, led in zip(ngram_sets(batch, words, "text"), ngram_sets(batch, words, "leader_text"), strict=True):
                differences = np.setxor1d(own, led, assume_unique=True)
                missing = (len(differences) + len(led) - len(own)) // 2
                shared = len(led) - missing
                linked = shared > 0 and 100 * shared >= percent * (len(own) + len(led) - shared)
                verdicts.append((linked, missing, len(differences) - missing, len(led)))
                lists.append(differences.view(np.int64))
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lists, np.zeros(0, np.int64)])))
            linked, *sizes = zip(*verdicts, strict=True) if verdicts else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("id"), pa.array(linked, pa.bool_()), *(pa.array(n, pa.int32()) for n in sizes), listed],
                ["leader", "id", "linked", "missing", "added", "leader_size", "differences"],
            )

    # Only texts of bucketed nodes are shuffled, on the leaders' side only those of leaders.
    side = lambda key, text: with_keys_of(texts.select(F.col("doc_id").alias(key), F.col("text").alias(text)), pairs, [key])
    return pairs.join(side("id", "text"), "id").join(side("leader", "leader_text"), "leader").mapInArrow(compare, RELATIVE)


def _open_groups(relative: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) links between nodes of different groups that have a leader in common.

    A node's ``weight`` tells how far it is from the leader; from ``reach`` on,
    it isn't linked with it, and at least one node of such a pair isn't. A pair
    must share as many differences as both weights together exceed the reach,
    by 100 + ``percent`` each. A group's ``excess`` is the least that its
    members exceed the reach by. So one of a node's rarest differences must be
    shared, after as many of the most frequent ones as must be shared besides.
    """
    placed = relative.join(groups, "id")
    mixed = placed.groupBy("leader").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
    placed = stored(placed.join(mixed.where("lo < hi AND n > 1").select("leader"), "leader"), "mixed-groups")
    weight, reach = 100 * F.col("missing") + percent * F.col("added"), (100 - percent) * F.col("leader_size")
    grams = placed.select("leader", "id", "component", "linked", weight.alias("weight"), F.explode("differences").alias("gram"))
    spread = grams.groupBy("leader", "gram").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    grams = stored(grams.join(spread.where("lo < hi").drop("lo", "hi"), ["leader", "gram"]), "shared-differences")

    of_group = placed.where("NOT linked").groupBy("leader", F.col("component").alias("other"))
    of_group = of_group.agg(F.count("*").alias("members"), F.min(weight - reach).alias("excess"))
    # All but this many of the differences that a node and a group's member must share.
    least = F.floor((F.col("weight") + F.col("excess") - 1) / (100 + percent))
    matrix = grams.where("NOT linked").select("leader", "gram", F.col("component").alias("other")).distinct()
    matrix = stored(matrix.join(of_group, ["leader", "other"]), "matrix")
    node = Window.partitionBy("leader", "id")
    ranked = grams.withColumn("nth", F.row_number().over(node.orderBy("n", "gram"))).withColumn("kept", F.count("*").over(node))
    # An excess is never below 1, which leaves out many rows before they are joined.
    ranked = ranked.where(F.col("nth") <= F.col("kept") - F.floor(F.col("weight") / (100 + percent)))
    asking = ranked.join(matrix, ["leader", "gram"]).where((F.col("component") != F.col("other")) & (F.col("nth") <= F.col("kept") - least))
    asking = stored(asking.select("leader", "id", "other", "members", "excess").distinct(), "asked-groups")
    # The union of a group of one is its member, which is compared at once.
    overlap = grams.join(asking.where("members > 1"), ["leader", "id"]).join(matrix.drop("members", "excess"), ["leader", "gram", "other"])
    qualified = overlap.groupBy("leader", "id", "other", "weight", "excess").agg(F.count("*").alias("shared")).where(F.col("shared") > least)
    opened = qualified.select("leader", "id", "other").unionByName(asking.where("members = 1").select("leader", "id", "other"))

    sides = ["missing", "added", "differences"]
    one = placed.select("leader", "id", "leader_size", *sides)
    two = placed.where("NOT linked").select("leader", F.col("component").alias("other"), F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in sides])
    pairs = opened.join(one, ["leader", "id"]).join(two, ["leader", "other"])
    both = F.size(F.array_intersect("differences", "dst_differences"))
    shared = F.col("leader_size") - F.col("missing") - F.col("dst_missing") + both
    total = 2 * F.col("leader_size") - F.col("missing") - F.col("dst_missing") + F.col("added") + F.col("dst_added")
    return pairs.where((shared > 0) & ((100 + percent) * shared >= percent * total)).select(F.col("id").alias("src"), "dst").distinct()


def link_similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``percent`` / 100 or more.

    ``documents`` needs doc_id and text; other columns are ignored. Returns,
    for every row, (doc_id, n_shingles, component_id): the size of its set of
    distinct n-grams of ``words`` words, and the smallest doc_id it is
    connected with, itself included. Null and empty texts have no n-grams and
    no links. Rows that share a doc_id count as linked; a null doc_id is linked
    with nothing and has a null component.
    """
    texts = keyed_texts(documents)
    signed = stored(_signatures(texts, words, band_count(percent)), "signatures")
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    of_set = linkable.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    nodes = stored(of_set, "nodes")
    dealt = nodes.select("id", "size", F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(dealt.join(shared, "band"), "buckets")
    central = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = buckets.join(central, "id").groupBy("band").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("leader"))
    to_leader = stored(buckets.join(leaders, "band").where("id <> leader").select("id", "leader").distinct(), "leaders")
    relative = stored(_compared_with_leaders(to_leader, texts, words, percent), "differences")
    links = relative.where("linked").select(F.col("id").alias("src"), F.col("leader").alias("dst"))
    bucketed = buckets.select("id").distinct()
    groups = connected_components(bucketed, links)
    more = stored(_open_groups(relative, groups, percent), "group-links")
    if not more.isEmpty():
        groups = connected_components(bucketed, links.unionByName(more))
    named = nodes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    placed = signed.join(named, "set_key", "left")
    alone = F.col("n_shingles") == 0
    return placed.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNull() | alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns kept, with one row left of each group of similar ones: that of the smallest doc_id.

    Different texts that share a doc_id are documents of their own. Rows with a
    null doc_id can't be linked and stay.
    """
    number = free_name(documents, "row_number")
    # Stored, since the numbers could differ if they were computed again.
    numbered = stored(documents.where("doc_id IS NOT NULL").withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    linked = link_similar_documents(numbered.select(F.col(number).alias("doc_id"), "text"), words, percent)
    keys = numbered.select(F.col(number).alias("row"), "doc_id", F.hash("text").alias("text_key"))
    member = F.struct("doc_id", "text_key", "row")
    groups = keys.join(linked.withColumnRenamed("doc_id", "row"), "row").groupBy("component_id").agg(F.min(member).alias("first"))
    # Copies without any n-gram are linked with nothing.
    first = groups.groupBy("first.doc_id", "first.text_key").agg(F.min("first.row").alias(number))
    kept = numbered.join(first.select(number), number, "left_semi").select(*documents.columns)
    return kept.unionByName(documents.where("doc_id IS NULL"))


def similar_document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of 85 % similar documents, by four-word shingles."""
    return link_similar_documents(read_table(spark, root, "documents"), words=4, percent=85)
