"""Synthetic documents and corpus helpers for the tests."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from creditloom.llm.byte_pairs import DEFAULT_TOKENIZER
from creditloom.llm.vocabularies import read_vocabulary
from tests.support import create_df

SYLLABLES = "ta re in on mi so lu ka ve do é ñ".split()

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    block bucket class_id count counts digest expression hash host ids kept n_tokens node offset
    path quality rank root row rule score shard start vector verdict word_0
""".split()

# Fragments whose boundaries tend to expose bugs in tokenizers and word splitters.
FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "a",
        "'s",
        "'ll",
        "'",
        "42",
        "x7",
        ".",
        ",",
        "!?",
        "--",
        "|",
        "<",
        "#",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *(
        "\u3000",
        "é",
        "à",
        "ß",
        "\u2581",
        "漢字",
        "🙂",
        "e\u0301",
        "<|endoftext|>",
        "<s>",
    ),
]

edge_case_texts = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, generate_text(5, 120)),
    (5, generate_text(5, 120)),
    (None, generate_text(6, 80)),
    (-7, "".join(FRAGMENTS)),
    (8, "z" * 30_000),
    (2**62, generate_text(9, 60_000)),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``COLLIDING_COLUMN_NAMES`` to ``df`` and coalesce it to two partitions."""
    extra_columns = (
        f"'other' AS `{name}`"
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the colliding columns."""
    return with_colliding_columns(create_df(spark, "doc_id long, text string", rows))


def read_corpus_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as a list of row tuples."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))


def reference_token_ids(text: str | None, end_id: int) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append ``end_id``."""
    return [
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
