"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality weight, and
smaller keys go first (Efraimidis and Spirakis). A source first gives all its
documents as often as its target allows in full, then as many as fill the
rest, in the order of their keys.

The running sums that find where a source's budget ends are taken in two
levels: over the ranges of a table sorted by source and key, then within each
range. Spark cuts these ranges to equal sizes, so a source with a large part of
all documents is spread over many tasks, whatever its weights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelscan.llm.tables import free_name, stored
from reelscan.sources.tables import read_table

# Sources in order take these weights in turn; together they give this share of all words, none more than the cap of its own.
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2.0

_WORD = r"[^\x20\x09-\x0D]+"
_MARK = r"[^\p{L}\p{N}\s.,;:!?'()-]"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def quality_weight(text: str = "text") -> Column:
    """Between 0.05 and 1: the fewer unusual marks among the characters, the larger."""
    marks = F.regexp_count(text, F.lit(_MARK)) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 4 * F.coalesce(marks, F.lit(0.0)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size): the words that each source is to give.

    Targets are proportional to the weights, up to the cap. What capped sources
    leave over raises the common level of the others: with sources ordered by
    cap over weight, it is the largest level at which all before are capped.
    """
    turn = F.pmod(F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(SOURCE_WEIGHTS)))
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn).cast("double")
    weighed = sizes.withColumns({"weight": weight, "cap": F.col("source_size") * MOST_EPOCHS})
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = W.partitionBy()
    before, ahead = by_cap.rowsBetween(W.unboundedPreceding, -1), by_cap.rowsBetween(0, W.unboundedFollowing)
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(ahead))
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_documents(documents: DataFrame, weight: Column) -> DataFrame:
    """(doc_id, source, text_key, size, source_size, target, copies) of every row.

    ``copies`` is how often the mix takes the document. ``documents`` needs
    doc_id, text and source; ``weight`` is an expression over it, larger for
    better texts. A null text has no words, a null source is a source of its
    own. Draws depend on doc_id and text alone, so reruns agree.
    """
    drawn = (F.pmod(F.xxhash64("doc_id", F.hash("text")), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    sized = stored(
        documents.select("doc_id", "source", F.hash("text").alias("text_key"), word_count().alias("size"), (-F.log(drawn) / weight).alias("key")), "sizes"
    )
    sized = stored(sized.orderBy("source", "key", "doc_id", "text_key").withColumn("range", F.spark_partition_id()), "ordered-sizes")
    in_range = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "ranges")
    targets = source_targets(in_range.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    earlier = F.sum("range_size").over(W.partitionBy("source").orderBy("range")) - F.col("range_size")
    placed = in_range.withColumn("earlier", earlier).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    placed = placed.select(F.col("r.source").alias("of_source"), F.col("range").alias("of_range"), "earlier", "source_size", "target")

    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - full * F.col("source_size")
    in_order = W.partitionBy("source", "range").orderBy("key", "doc_id", "text_key").rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("earlier") + F.sum("size").over(in_order) - F.col("size") / 2
    joined = sized.join(placed, F.expr("source <=> of_source AND range = of_range"))
    # The document across which the budget ends is taken if that comes nearer to the target.
    copies = full + (middle < rest).cast("int")
    return joined.select("doc_id", "source", "text_key", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_copies(documents: DataFrame, weight: Column) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``, how often each is taken.

    A column ``copies`` of the input is replaced. Equal rows are taken equally often, as the one taken most.
    """
    documents = documents.drop("copies")
    own = {name: free_name(documents, f"in_{name}") for name in ("doc_id", "text_key", "source")}
    taken = mix_documents(documents, weight).where("copies > 0").groupBy(*[F.col(name).alias(alias) for name, alias in own.items()])
    values = {"doc_id": F.col("doc_id").cast("long"), "text_key": F.hash("text"), "source": F.col("source")}
    same = reduce(Column.__and__, (value.eqNullSafe(F.col(own[name])) for name, value in values.items()))
    return documents.join(taken.agg(F.max("copies").alias("copies")), same).drop(*own.values())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes of it."""
    mixed = mix_documents(read_table(spark, root, "documents"), quality_weight())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
