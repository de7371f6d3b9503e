"""Licence detection by hashing normalised text, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from batchlens.llm.license_catalog import built_in_licenses, long_license_digests
from batchlens.llm.tables import document_key, explode_copies
from batchlens.llm.text import sanitize_text
from batchlens.runtime import broadcast_if_small

# Word prefixes treated as equivalent, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n]*?"
# Matches lines like "Copyright (c) 2024 Name", but not wrapped lines starting "copyright notice".
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*\d{4}|©)[^\n]*"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)][ \t]+(?=\p{L})"


def scan_licenses(docs: DataFrame, catalog_df: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``text_license`` and ``licenses`` for every row.

    Texts are normalised for case, punctuation, whitespace, list numbers, copyright lines and
    spelling variants, then hash-joined on their SHA-256 to ``catalog_df`` (``license_id``,
    ``text``). The default catalogue is :func:`built_in_licenses` plus :func:`long_license_digests`.
    ``digest`` is the hash of the full text, and ``text_license`` is the licence it matches, if any
    (the smallest id if several match). Each complete paragraph and line is also looked up, to
    detect embedded notices. ``licenses`` is the sorted list of all matches. Matching is exact after
    normalisation, so incidental mentions and negated notices never match.

    Empty texts match no licence. Rows with null or duplicate ids are scanned normally. Only
    matches and one row per document are shuffled.
    """
    spark = docs.sparkSession
    if catalog_df is None:
        digests_df = license_digests(built_in_licenses(spark)).union(
            long_license_digests(spark)
        )
    else:
        digests_df = license_digests(catalog_df)
    lines = col("lines")
    paragraphs = array_remove(split(lines, "\n\n"), lines)
    candidates = concat(array(lines), paragraphs, split(lines, "\n"))
    is_full_text = col("place") == 0
    matches_df = (
        docs.select(
            document_key(), normalize_license_text(sanitize_text()).alias("lines")
        )
        .select("document", posexplode(candidates).alias("place", "unit"))
        .select("document", "place", _hash_normalized_text(col("unit")).alias("digest"))
        .join(broadcast_if_small(digests_df), "digest", "left")
        .where(is_full_text | col("license_id").isNotNull())
        .groupBy("document")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            collect_set(when(is_full_text, col("license_id"))).alias("entire"),
            sort_array(collect_set("license_id")).alias("licenses"),
            count_if(is_full_text).alias("entire_rows"),
        )
    )
    copy_count = expr("entire_rows div greatest(size(entire), 1)").alias("copies")
    text_license = array_min("entire").alias("text_license")
    result_df = matches_df.select(
        "document.doc_id", "digest", text_license, "licenses", copy_count
    )
    return explode_copies(result_df)


def license_digests(catalog_df: DataFrame) -> DataFrame:
    """Return distinct ``license_id`` and ``digest`` pairs, skipping null ids and empty texts."""
    return (
        catalog_df.select(
            "license_id",
            _hash_normalized_text(normalize_license_text(sanitize_text())).alias(
                "digest"
            ),
        )
        .where(
            col("license_id").isNotNull()
            & (col("digest") != _hash_normalized_text(lit("")))
        )
        .distinct()
    )


def normalize_license_text(text: Column) -> Column:
    """Reduce text to the lowercase letters and digits used for matching, keeping line breaks."""
    text = regexp_replace(lower(text), r"\r\n?", "\n")
    text = regexp_replace(
        text, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    text = replace(text, lit(" & "), lit(" and "))
    text = regexp_replace(text, r"[^\p{L}\p{N} \n]+", " ")
    text = concat(lit(" "), replace(text, lit("\n"), lit("\n ")))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(f" {variant}"), lit(f" {canonical}"))
    return replace(text, lit(" "))


def _hash_normalized_text(normalized_text: Column) -> Column:
    return sha2(replace(normalized_text, lit("\n")), 256)
