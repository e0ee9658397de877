"""Helpers for small synthetic corpora, and edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id_key",
        "text_key",
        "row",
        "number",
        "bucket",
        "bytes",
        "start",
        "count",
        "component",
        "pivot",
        "seed",
    ),
    *(
        "score",
        "label",
        "spans",
        "class_id",
        "n_tokens",
        "token_ids",
        "place",
        "part",
        "_key_hash",
        "odd.name",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "it's  THEY'RE we'll   12345 3.14 ...!!!",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ é ́a Å",
    "no  break  em　 wide\u0085 next    \x1c ​ x",
    "漢字とかな 한국어 ภาษาไทย 🙂👩‍👩‍👧 \U00013000 \U0010ffff",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext <s></s> <unk> <0x41>",
    "▁ ▁▁marked▁ \x00 ﻿ �",
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: bool = False,
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], rng: random.Random) -> str:
    """Replace the words at the given positions with random tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"zz{rng.getrandbits(40):x}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def generate_fuzz_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts that mix edge-case substrings, repeated characters and random code points."""
    pool = (
        "".join(filter(None, EDGE_CASE_TEXTS))
        + " the quick internationalization of aaa banana "
    )

    def generate_fragment() -> str:
        start = rng.randrange(len(pool))
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])
        )
        return rng.choice(
            [
                pool[start : start + rng.randint(1, 15)],
                pool[start] * rng.randint(1, 40),
                random_char,
            ]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randint(1, 12)))
        for _ in range(count)
    ]


def reference_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {doc_id: doc_id for doc_id in ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return components
