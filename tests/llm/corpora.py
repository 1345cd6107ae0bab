"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.corpus import CORPUS_SCHEMAS
from adloom.sources.tables import get_table_path
from tests.support import create_arrow_table, create_df

Document = tuple[int | None, str | None]

VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ka", "lo", "mü", "ri", "sé", "tan", "vo", "zu", "ne"], repeat=3
    )
]

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CLASHING_COLUMNS = """id variant row key hash word bits seed start end spans dropped removed rank kept size draw weight
    target number fingerprint host score n_words n_lines _word _bits a.b `q`""".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random text averaging eight words per sentence and four sentences per line."""
    separators = [" "] * 28 + [". "] * 3 + [".\n"]
    return (
        "".join(
            rng.choice(VOCABULARY) + rng.choice(separators) for _ in range(n_words)
        ).rstrip(". \n")
        + "."
    )


def make_edge_case_documents() -> list[Document]:
    """Build typical documents with shared passages, plus null and duplicate IDs and null, empty and very long texts."""
    rng = Random(7)
    passage = generate_text(rng, 70)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 80)
    texts = [generate_text(rng, rng.randrange(1, 150)) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 30)}\n{passage}\n{generate_text(rng, 30)}"
        for _ in range(3)
    ]
    texts += [
        texts[3],
        f"{passage}\n{passage}",
        passage.upper(),
        f" \t{passage}\r\n\n\x0b\n",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "\n",
        "one",
        "two words",
        "nul\x00 emoji 😀\u00a0İ ß\u2028end",
    ]
    texts += ["echo " * 400, "a" * 70_000, f"{generate_text(rng, 40_000)}\n{passage}"]
    ids = rng.sample(range(-20, 200), len(texts))
    duplicate_id_rows = [
        (500, duplicate_text),
        (500, duplicate_text),
        (501, f"{duplicate_text}\nfirst variant"),
        (501, f"{null_id_text}\nsecond variant"),
    ]
    return [
        *zip(ids, texts, strict=True),
        *duplicate_id_rows,
        (2**62, passage),
        (None, null_id_text),
        (None, None),
        (None, duplicate_text),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document | tuple], clashing: bool = False
) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    df = create_df(
        spark, CORPUS_SCHEMAS["documents"], _to_document_dicts(rows)
    ).repartition(3)
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CLASHING_COLUMNS if clashing]
    )


def write_corpus(
    output_dir: Path, documents: Iterable[tuple] = (), **tables: list[tuple]
) -> str:
    """Write all corpus tables as Parquet and return the directory. Tables are empty unless rows are given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables["documents"] = _to_document_dicts(documents)
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(output_dir), name),
        )
    return str(output_dir)


def _to_document_dicts(rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            get_table_path(data_dir, table_name), columns=list(columns)
        ).to_pylist()
    ]


def doc_id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def deduplicate_and_sort_documents(rows: Iterable[Document]) -> list[Document]:
    """Return distinct documents sorted by ID (nulls last), then by the signed hash of their text."""

    def hash_text(text: str | None) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), 42), signed=True
        )

    return sorted(
        set(rows), key=lambda row: (doc_id_sort_key(row[0]), hash_text(row[1]))
    )


def assert_preserves_input_columns(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that input columns with colliding names are unchanged, except those in ``replaced``."""
    for row in result_df.drop("text").collect():
        assert {row[name] for name in set(CLASHING_COLUMNS) - set(replaced)} == {"mine"}
