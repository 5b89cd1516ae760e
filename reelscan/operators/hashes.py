"""256-bit fingerprints as table columns: audit, import, export and comparison.

A fingerprint is stored as ``hash_hex`` (64 lower-case hex digits of 32 bytes,
bit 8k + j at position j of byte k) and four signed words ``w0..w3`` (bit
64k + j at position j of word k). Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BITS = 256
FORMS = ("line", "grid", "packed", "bits")
WORDS = ("w0", "w1", "w2", "w3")


def cleaned_text(col: str = "text") -> Column:
    """Text with spaces, tabs, CR and LF removed anywhere."""
    return F.regexp_replace(F.col(col), r"[ \t\r\n]", "")


def hash_verdict(form: str = "form", text: str = "text", blob: str = "blob", n_bits: int = N_BITS) -> Column:
    """First failing check of a stored hash: form, null, length, symbol; otherwise valid."""
    f = F.col(form)
    is_text = f.isin("line", "grid")
    is_packed = f == "packed"
    is_bits = f == "bits"
    clean = cleaned_text(text)
    value_null = F.when(is_text, F.col(text).isNull()).otherwise(F.col(blob).isNull())
    bad_length = (
        F.when(is_text, F.length(clean) != n_bits)
        .when(is_packed, F.length(F.col(blob)) != n_bits // 8)
        .otherwise(F.length(F.col(blob)) != n_bits)
    )
    bad_symbol = F.when(is_text, clean.rlike("[^01]")).when(is_bits, ~F.hex(F.col(blob)).rlike("^(0[01])*$")).otherwise(
        F.lit(False)
    )
    return (
        F.when(~f.isin(*FORMS) | f.isNull(), F.lit("form"))
        .when(value_null, F.lit("null"))
        .when(bad_length, F.lit("length"))
        .when(bad_symbol, F.lit("symbol"))
        .otherwise(F.lit("valid"))
    )


def packed_to_digits(packed_hex: Column) -> Column:
    """256 digits, bit 0 first, from the hex of 32 packed bytes (least significant bit first in each byte)."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(31)),
            lambda k: F.reverse(F.lpad(F.conv(F.substring(packed_hex, k * 2 + 1, 2), 16, 2), 8, "0")),
        ),
        "",
    )


def stored_digits(form: str = "form", text: str = "text", blob: str = "blob") -> Column:
    """The 256 hash digits of a valid stored record, whatever its form."""
    f = F.col(form)
    return (
        F.when(f.isin("line", "grid"), cleaned_text(text))
        .when(f == "bits", F.regexp_replace(F.hex(F.col(blob)), "0([01])", "$1"))
        .otherwise(packed_to_digits(F.lower(F.hex(F.col(blob)))))
    )


def digits_to_hex(digits: Column) -> Column:
    """hash_hex from 256 digits: byte k packs digits 8k..8k+7, least significant first."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(31)),
            lambda k: F.lpad(F.lower(F.conv(F.reverse(F.substring(digits, k * 8 + 1, 8)), 2, 16)), 2, "0"),
        ),
        "",
    )


def digits_to_word(digits: Column, k: int) -> Column:
    """Signed 64-bit word k: digits 64k..64k+63 with digit 64k + j at bit position j."""
    return F.conv(F.reverse(F.substring(digits, 64 * k + 1, 64)), 2, -10).cast("long")


def fingerprint_columns(digits: Column) -> list[Column]:
    return [digits_to_hex(digits).alias("hash_hex")] + [digits_to_word(digits, k).alias(f"w{k}") for k in range(4)]


def audit_hash_records(imports: DataFrame) -> DataFrame:
    """A verdict per distinct record_id: valid, or form, null, length or symbol."""
    return (
        imports.dropDuplicates(["record_id"])
        .select("record_id", "path", "form", hash_verdict().alias("verdict"))
    )


def import_hash_records(imports: DataFrame) -> DataFrame:
    """Valid records in the common fingerprint layout (record_id, path, hash_hex, w0..w3)."""
    valid = imports.dropDuplicates(["record_id"]).where(hash_verdict() == "valid")
    return valid.select("record_id", "path", stored_digits().alias("_d")).select(
        "record_id", "path", *fingerprint_columns(F.col("_d"))
    )


def hex_digits(hash_hex: str = "hash_hex") -> Column:
    """The 256 digits of a fingerprint from its hex."""
    return packed_to_digits(F.col(hash_hex))


def export_packed(fps: DataFrame, keys: list[str]) -> DataFrame:
    return fps.select(*keys, F.unhex("hash_hex").alias("packed"))


def export_line(fps: DataFrame, keys: list[str]) -> DataFrame:
    return fps.select(*keys, hex_digits().alias("line"))


def export_grid(fps: DataFrame, keys: list[str]) -> DataFrame:
    """16 lines of 16 digits, each followed by a newline: 272 characters."""
    return fps.select(*keys, hex_digits().alias("_d")).select(
        *keys,
        F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.lit(15)),
                lambda y: F.concat(F.substring(F.col("_d"), y * 16 + 1, 16), F.lit("\n")),
            ),
            "",
        ).alias("grid"),
    )


def hamming(a: str, b: str) -> Column:
    """Number of differing bits between fingerprints with word columns ``{a}w0..`` and ``{b}w0..``."""
    total = None
    for w in WORDS:
        c = F.bit_count(F.col(f"{a}{w}").bitwiseXOR(F.col(f"{b}{w}")))
        total = c if total is None else total + c
    return total.cast("int")


def similarity(distance: Column) -> Column:
    """Share of equal bits, (256 - distance) / 256, exact in binary floating point."""
    return (F.lit(N_BITS) - distance).cast("double") / F.lit(float(N_BITS))


AUDIT_HASH_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM hash_imports),
c AS (SELECT *, regexp_replace(text, '[ \\t\\r\\n]', '', 'g') AS clean FROM r)
SELECT record_id, path, form,
  CASE WHEN form IS NULL OR form NOT IN ('line', 'grid', 'packed', 'bits') THEN 'form'
       WHEN form IN ('line', 'grid') AND text IS NULL THEN 'null'
       WHEN form IN ('packed', 'bits') AND blob IS NULL THEN 'null'
       WHEN form IN ('line', 'grid') AND length(clean) <> 256 THEN 'length'
       WHEN form = 'packed' AND octet_length(blob) <> 32 THEN 'length'
       WHEN form = 'bits' AND octet_length(blob) <> 256 THEN 'length'
       WHEN form IN ('line', 'grid') AND regexp_matches(clean, '[^01]') THEN 'symbol'
       WHEN form = 'bits' AND NOT regexp_full_match(hex(blob), '(0[01])*') THEN 'symbol'
       ELSE 'valid' END AS verdict
FROM c
"""
