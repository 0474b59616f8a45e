"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import SCHEMAS
from tallyhouse.session import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "doc",
    "rank",
    "cut",
    "spans",
    "removed",
    "fingerprint",
    "component_id",
    "score",
    "threshold",
    "toxic",
    "rejected",
    "segment",
    "term",
    "token_ids",
    "shard",
    "slot",
    "number",
    "total",
    "range",
    "host",
    "key",
    "a.b",
)


def random_text(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze bra dil",
) -> str:
    """Generate synthetic words with enough randomness that word sequences do not repeat by chance."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[table_name]).repartition(3)


def make_documents(
    spark: SparkSession, texts: list[tuple[int | None, str | None]]
) -> DataFrame:
    return make_table(
        spark,
        "documents",
        [
            (doc_id, text, "xx", "web", text and len(text) or 0)
            for doc_id, text in texts
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a test data table as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def word_matches(text: str | None) -> list[re.Match]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def words(text: str | None) -> tuple[str, ...]:
    return tuple(match[0] for match in word_matches(text))


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)


# Nulls, blanks, a very long text, a very long word, ties and duplicate rows.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t...\n"),
    (4, random_text("long", 120_000)),
    (5, "z" * 30_000),
    (6, random_text("twice", 70)),
    (6, random_text("twice", 70)),
    (7, random_text("twice", 70)),
    (None, random_text("nameless", 30)),
    (-8, "Ünï 你好 🙂 \x00 one"),
    (2**62, "one"),
]
