"""Finding benchmark passages in documents, also where single words were replaced.

Spaced seeds are patterns of word positions of which some are ignored. The
words under each seed are hashed at every place of every document and
benchmark item, and equal hashes are joined. Around each hit, both texts are
laid side by side and their words compared. Items shorter than a passage have
seeds of their own, which lie wholly inside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm.tables import keyed_texts, stored
from reelscan.llm.wording import with_words, word_at, word_places
from reelscan.sources.tables import read_table

# Word positions that each seed looks at. The second one fits into any 13 words of which 2 were replaced.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7))

# A passage counts as leaked if this many words in a row (or the whole item, if shorter) agree in this share.
PASSAGE_WORDS = 13
AGREEING = 0.8

# For shorter items, by their number of words: places that are looked at together. Whichever words are replaced
# while ``AGREEING`` of them stay, one of these groups is left whole.
SHORT_SEEDS = {
    1: ((0,),),
    2: ((0, 1),),
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 4), (2, 3, 4)),
    6: ((0, 1, 2), (3, 4, 5)),
    7: ((0, 1, 2), (3, 4, 5, 6)),
    8: ((0, 1, 2, 3), (4, 5, 6, 7)),
    9: ((0, 1, 2, 3), (4, 5, 6, 7, 8)),
    10: ((0, 1, 2), (3, 4, 5), (6, 7, 8, 9)),
    11: ((0, 1, 2), (3, 4, 5, 6), (7, 8, 9, 10)),
    12: ((0, 1, 2, 3), (4, 5, 6, 7), (8, 9, 10, 11)),
}

# Benchmark seeds sent to every task at once; a larger benchmark is joined in several blocks.
BROADCAST_SEEDS = 1_000_000


def _seed_hash(seed: tuple[int, ...], place: Column) -> Column:
    """The hash of the words that a seed sees from a place on."""
    return F.xxhash64(F.lit(",".join(map(str, seed))), *(word_at("words", place + o) for o in seed))


def _short_seeds(length: int) -> list[tuple[int, tuple[int, ...]]]:
    """(place, seed) of each group of places in an item of so many words."""
    return [(group[0], tuple(o - group[0] for o in group)) for group in SHORT_SEEDS[length]]


def _item_seeds(items: DataFrame, lengths: list[int]) -> DataFrame:
    """(item_id, at, length, short, seed) of every item; ``short`` holds the words of items shorter than a passage."""
    items = items.withColumnRenamed("item_words", "words").withColumn("length", F.size("words"))
    whole = items.where(F.col("length") >= PASSAGE_WORDS).select("*", word_places().alias("at"))
    none = F.lit(None).cast("array<string>").alias("short")
    seeds = whole.select("item_id", "at", "length", none, F.explode(F.array(*(_seed_hash(seed, F.col("at")) for seed in SEEDS))).alias("seed"))
    for length in lengths:
        own = F.array(*(F.struct(F.lit(at).alias("at"), _seed_hash(seed, F.lit(at)).alias("seed")) for at, seed in _short_seeds(length)))
        short = items.where(F.col("length") == length).select("item_id", "length", F.col("words").alias("short"), F.explode(own).alias("own"))
        seeds = seeds.unionByName(short.select("item_id", "own.at", "length", "short", "own.seed"))
    return seeds


def _short_agrees(start: Column, longest: int) -> Column:
    """Whether a short item, of ``longest`` words at most, agrees with the document around a hit; true for other items."""
    same = (F.coalesce(word_at("words", start + o) == word_at("short", F.lit(o)), F.lit(False)).cast("int") for o in range(longest))
    return F.col("short").isNull() | (sum(same, F.lit(0)) / F.col("length") >= AGREEING)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, start, agreeing) of every benchmark passage found in a document.

    ``start`` is the word at which the item would begin (negative if its
    beginning is cut off) and ``agreeing`` the share of equal words in the best
    ``PASSAGE_WORDS`` in a row. ``documents`` needs doc_id and text,
    ``benchmark`` item_id and text; other columns are ignored. Null and empty
    texts match nothing; repeated rows are reported once.
    """
    items = with_words(benchmark.select("item_id", F.col("text").cast("string").alias("text"))).where("size(words) > 0")
    items = stored(items.select("item_id", F.col("words").alias("item_words")).distinct(), "benchmark-items")
    lengths = sorted(r[0] for r in items.select(F.size("item_words")).where(F.size("item_words") < PASSAGE_WORDS).distinct().collect())
    shapes = sorted({*SEEDS, *(seed for length in lengths for _, seed in _short_seeds(length))})
    seeds = stored(_item_seeds(items, lengths), "benchmark-seeds")
    texts = with_words(keyed_texts(documents)).select("doc_id", "text_key", "words")
    placed = texts.select("doc_id", "text_key", "words", word_places().alias("i"))
    placed = placed.select("*", F.explode(F.array(*(_seed_hash(seed, F.col("i")) for seed in shapes))).alias("seed"))

    blocks = max(1, -(-seeds.count() // BROADCAST_SEEDS))
    start = F.col("i") - F.col("at")
    found = None
    for block in range(blocks):
        sent = F.broadcast(seeds.where(F.pmod(F.xxhash64("item_id", "at"), F.lit(blocks)) == block))
        beside = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
        hits = placed.join(sent, "seed")
        if lengths:  # few words often meet by chance, so short items are compared at once
            hits = hits.where(_short_agrees(start, lengths[-1]))
        hits = hits.select("doc_id", "text_key", "item_id", start.alias("start"), beside.alias("beside"))
        found = hits if found is None else found.unionByName(hits)

    # Where the item begins before the document, ``beside`` holds only its rest.
    compared = found.groupBy("doc_id", "text_key", "item_id", "start").agg(F.first("beside").alias("beside")).join(items, "item_id")
    own = F.slice("item_words", F.greatest(-F.col("start"), F.lit(0)) + 1, F.size("item_words"))
    equal = F.zip_with(own, "beside", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    wanted = F.least(F.size("item_words"), F.lit(PASSAGE_WORDS))
    spans = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("wanted") + 1, F.lit(1))),
        lambda first: F.aggregate(F.slice("equal", first, F.col("wanted")), F.lit(0), lambda total, x: total + x),
    )
    judged = compared.withColumns({"equal": equal, "wanted": wanted}).withColumn("agreeing", F.array_max(spans) / F.col("wanted"))
    return judged.where(F.col("agreeing") >= AGREEING).select("doc_id", "text_key", "item_id", "start", "agreeing")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark passage."""
    leaked = find_leaks(documents, benchmark).select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).distinct()
    same = documents["doc_id"].eqNullSafe(leaked["in_doc"]) & (F.hash(documents["text"]) == leaked["in_text"])
    return documents.join(leaked, same, "left_anti")


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item of which it holds a passage, with its place and the share of equal words."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "agreeing")
