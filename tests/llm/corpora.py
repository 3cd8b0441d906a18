"""Small test corpora and reference text-processing helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import struct
import zlib
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ÉCOLE École école İstanbul ΟΔΟΣ K",
    "no break   em　 \u0085 next\x1c\x1f \x00 nul\x00",
    "日本語のテキスト😀 🙂🙂 é ́",
    "a<|endoftext|>b <|endoftext|>  <|startoftext|>\n",
    "it's  they'll\r\n\r\n 12,345.6!  ",
    "x" * 3000,
]
CLASHING_COLUMNS = "size digest key words score kept length offset row language gram root start label count".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri po an el".split()


def generate_text(num_words: int, seed: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate `num_words` random, space-separated words from `syllables`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a corpus from (id, text) pairs in up to three partitions, adding columns that collide with operator columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.nulls(len(rows), pa.string())
            for name in ["lang", *CLASHING_COLUMNS]
        },
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def read_document_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_on_whitespace(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def reference_token_ids(tokenizer_path: str, text: str | None) -> list[int]:
    """Encode the full text directly with the `tokenizers` library."""
    return _tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


_tokenizer = cache(Tokenizer.from_file)
