"""Finding personal data, and the words that give away whose it is.

Addresses, card and phone numbers are protected entities. A word reveals an
entity if documents hold the two together far more often than chance: their
normalised pointwise mutual information over the corpus reaches a threshold.
Such words are reported, and generalised or removed, wherever they stand in a
document that holds the entity.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscan.llm.redaction import SPANS, Span, count_kind, digest_of, listed, redact
from reelscan.llm.repeats import with_places
from reelscan.llm.tables import keyed_texts, stored
from reelscan.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Normalised mutual information from which a word discloses an entity (1: they never occur apart).
DISCLOSURE = 0.8

# A word of a single document reveals an entity only if it stands within so many characters of it, or is part of an
# address with so many letters: that both occur nowhere else proves nothing by itself.
BESIDE = 40
LEAST_LETTERS = 3

# Words and entities in more than one of so many documents are sent to every task with their counts, so that most
# pairs that can't reach the threshold are never formed.
FREQUENT = 1000

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")

_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[d] for d in values[1::2])) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """(kind, start, end) of every e-mail or IP address, card and phone number, by kind, then by start."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def _short_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _entity_keys(text: str, spans: list[Span]) -> set[int]:
    """A hash of each entity, however it is spaced."""
    return {_short_hash(re.sub(r"[\s().-]", "", text[start:end].lower())) for _, start, end in spans}


def _terms(text: str) -> set[str]:
    return {word.lower() for word in set(_WORD.findall(text))}


def _scan(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans, entities) of every text: its entities, and their hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found, keys = [], []
            for text in batch.column(2).to_pylist():
                spans = find_entities(text or "")
                found.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                keys.append(list(_entity_keys(text or "", spans)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, span), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "spans", "entities"],
            )

    return texts.mapInArrow(scan, f"doc_id long, text_key int, spans {SPANS}, entities array<long>")


def _document_counts(texts: DataFrame) -> DataFrame:
    """(term, documents): in how many texts each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(_terms(text or ""))
            if len(seen) > 300_000:
                yield rows()
                seen.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("documents"))


def _places_of(text: str, spans: list[Span], wanted: dict[str, list[int]]) -> tuple[dict[str, list[dict]], set[str]]:
    """Where each wanted word stands outside the entities, and the words that are tied to one.

    A word is tied to an entity that it stands beside, and to an address that
    it is a part of. A name that recurs is tied to all: a word that occurs more
    than once, always with a capital.
    """
    covered, beside, places, tied = bytearray(len(text)), bytearray(len(text)), defaultdict(list), set()
    addresses = " ".join(text[start:end].lower() for kind, start, end in spans if kind == "email")
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
        low, high = max(0, start - BESIDE), min(len(text), end + BESIDE)
        beside[low:high] = b"\1" * (high - low)
    for m in _WORD.finditer(text):
        term = m[0].lower()
        if term in wanted and 1 not in covered[m.start() : m.end()]:
            places[term].append({"start": m.start(), "end": m.end()})
            if 1 in beside[m.start() : m.end()] or (len(term) >= LEAST_LETTERS and term in addresses):
                tied.add(term)
    tied.update(term for term, at in places.items() if len(at) > 1 and all(text[place["start"]].isupper() for place in at))
    return places, tied


def _together(texts: DataFrame, terms: dict[str, int], entities: dict[int, int], total: int) -> DataFrame:
    """(doc_id, text_key, term, tied, entities, places): words and the entities of their text that they may reveal.

    ``terms`` and ``entities`` count the documents of the frequent ones. Two
    that stand together whenever the rarer one occurs share the most
    information; pairs that would miss the threshold even then are left out.
    """
    rare = total / FREQUENT

    def may_reveal(a: float, b: float) -> bool:
        return max(a, b) / total <= (min(a, b) / total) ** DISCLOSURE * (1 + 1e-9)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.int64()), place]
        for batch in batches:
            for doc_id, text_key, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = text.as_py() or ""
                spans = find_entities(text)
                if not spans:
                    continue
                by_count = defaultdict(list)
                for key in _entity_keys(text, spans):
                    by_count[entities.get(key, rare)].append(key)
                wanted = {}
                for term in _terms(text):
                    n = terms.get(term, rare)
                    if near := [key for count, keys in by_count.items() if may_reveal(count, n) for key in keys]:
                        wanted[term] = near
                places, tied = _places_of(text, spans, wanted)
                rows = [(doc_id.as_py(), text_key.as_py(), term, term in tied, wanted[term], at) for term, at in places.items()]
                if rows:
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "term", "tied", "entities", "places"])

    return texts.mapInArrow(scan, "doc_id long, text_key int, term string, tied boolean, entities array<long>, places array<struct<start:long,end:long>>")


def _revealing(texts: DataFrame, scanned: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end) of every word that reveals an entity of its text."""
    total = scanned.count()
    counts = stored(_document_counts(texts), "term-counts")
    holding = stored(scanned.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("holding")), "entity-counts")
    frequent = [{r[0]: r[1] for r in table.where(table[1] > total / FREQUENT).collect()} for table in (counts, holding)]
    together = stored(_together(texts, *frequent, total), "terms-by-entities")

    pairs = together.select("term", F.explode("entities").alias("entity")).groupBy("entity", "term").agg(F.count("*").alias("both"))
    joint = F.col("both") / F.lit(float(total))
    chance = (F.col("holding") / F.lit(float(total))) * (F.col("documents") / F.lit(float(total)))
    share = F.when(joint >= 1, 0.0).otherwise(F.log(joint / chance) / -F.log(joint))
    disclosing = pairs.join(holding, "entity").join(counts, "term").where(share >= DISCLOSURE).select("entity", "term", "documents")
    found = together.select("doc_id", "text_key", "term", "tied", "places", F.explode("entities").alias("entity")).join(disclosing, ["entity", "term"])
    found = found.where("documents > 1 OR tied")
    return found.select("doc_id", "text_key", F.explode("places").alias("at")).select("doc_id", "text_key", "at.*")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) of every row: its entities, then the words (kind ``term``) that reveal them.

    ``documents`` needs doc_id and text; other columns are ignored. A null text
    holds nothing. Words are judged over all documents, however few hold the
    entity; a word that occurs in no other document must also stand beside the
    entity, be part of an address, or recur as a name. Repeated rows count as documents of their own.
    """
    texts = keyed_texts(documents)
    scanned = stored(_scan(texts), "personal-data")
    revealed = _revealing(texts, scanned)
    terms = revealed.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).agg(
        F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms")
    )
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    spans = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    return scanned.join(terms, same, "left").select("doc_id", "text_key", spans.alias("spans"))


def sanitise_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, text) of every row, with entities and the words that reveal them replaced by their kinds in brackets."""
    spans = find_personal_data(documents).distinct().select("doc_id", "text_key", F.explode("spans").alias("s")).select("doc_id", "text_key", "s.*")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            texts = [t and redact(t, [(s["kind"], s["start"], s["end"]) for s in found or []]) for t, found in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    joined = with_places(keyed_texts(documents), spans, ["kind", "start", "end"])
    return joined.select("doc_id", "text", "places").mapInArrow(replace, "doc_id long, text string")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many entities of each kind it holds, a digest of their places, and all spans found."""
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        digest_of(KINDS).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
