"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
        | {"n_chars": "int64"}
    ),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's  TWO",
    "İÉ é é ß x   😀𝄞 日本語のテキスト。\x00\x1c\x85 ΟΔΟΣ",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "123 ... !!! $%& |<>",
    "\nleading and trailing\n\n",
)
# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "lines",
        "slots",
        "doc",
        "tie",
        "bytes",
        "id_hash",
        "text_hash",
        "guess",
        "group",
    ),
    *(
        "probability",
        "run",
        "start",
        "x0",
        "matches_0",
        "_salt",
        "_given_text",
        "a.b",
        "c`d e",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(3)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as tuples, such as (id, text) or (id, label)."""
    arrow_table = pq.read_table(
        f"{folder}/{name}.parquet", columns=SCHEMAS[name].names[:2]
    )
    return list(zip(*arrow_table.to_pydict().values()))


def build_edge_case_rows() -> list[tuple]:
    """Build rows with unusual or very long texts, extreme/null/duplicate ids and a duplicate row."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "z" * 5_000], start=10)
    )
    rows += [
        (-(2**63), generate_text(2, 40)),
        (2**63 - 2, generate_text(3, 70)),
        (None, generate_text(4, 60)),
    ]
    return [
        *rows,
        (7, generate_text(5, 60)),
        (7, generate_text(6, 60)),
        (8, generate_text(7, 60)),
        (8, generate_text(7, 60)),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = (
        f"{n} AS `{name.replace('`', '``')}`"
        for n, name in enumerate(CONFLICTING_COLUMN_NAMES)
    )
    return docs_df.selectExpr("*", *extra_columns)


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == list(
            range(len(CONFLICTING_COLUMN_NAMES))
        )


def generate_labelled_sentences() -> tuple[list[tuple], list[tuple]]:
    """Generate sentences and their toxicity labels. Every fourth sentence has a mild insult."""
    insults = ("idiot", "moron", "stupid", "pathetic", "worthless")
    sentences = []
    labels = []
    for n in range(1000, 1400):
        middle_word = (
            insults[n % len(insults)] if n % 4 == 0 else generate_text(3 * n, 1)
        )
        sentences.append(
            (n, f"{generate_text(n, 5)} {middle_word} {generate_text(7 * n, 5)}.")
        )
        labels.append((n, int(n % 4 == 0)))
    return sentences, labels
