"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": [("doc_id", pa.int64()), ("text", pa.string())],
    "labels": [("doc_id", pa.int64()), ("quality", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
    "items": [
        ("item_id", pa.int64()),
        ("question", pa.string()),
        ("answer", pa.string()),
    ],
    "pages": [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())],
    "embeddings": [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ],
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "a blocks cell component component_id copies copy count digest document drawn family "
    "fingerprint ids kept kept_text key leak leaks license_id lines mask n_links n_tokens node "
    "piece_ids pieces pre_token quality references row score seed source_id spans start"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "  Two  words ",
    "it's they're 'tis ''s 12345 x\n\n y",
    "a<|endoftext|>b <|endoftext|> <s> </s> <unk> <0x41>",
    "▁literal ▁ sign, no\u00a0break\u2003space, \x00 and \x1c",
    "Ünïcödé 日本語のテキスト 🙂👩\u200d👩\u200d👧 e\u0301 İß \ufeff\ufffd",
]

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne or pi qua re si tu ve wi yo".split()
_COMMON_WORDS = "the of and to in is that for with as".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def generate_edge_case_documents(
    long_words: int = 20_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a long text, a duplicate row, and reused, null and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50, long_words)),
        (51, generate_text(51, 40)),
        (51, generate_text(51, 40)),
        (52, generate_text(52, 30)),
        (52, generate_text(53, 30)),
        (None, generate_text(51, 40)),
        (None, generate_text(54, 40)),
        (None, None),
        (-(2**63), "x" * 3000),
        (2**63 - 1, generate_text(53, 30)),
    ]


def to_arrow_table(rows: Iterable[Sequence], name: str) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with dummy columns to expose column name collisions."""
    df = spark.createDataFrame(to_arrow_table(rows, name)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def write_corpus(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), directory / f"{name}.parquet"
        )
    return str(directory)


def read_table_rows(table_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{table_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
