"""Helpers for building test documents. All texts built with them are synthetic."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support.tables import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "content count draw fingerprint hash holder host ids item_id kept number order paths position row row_key score "
    "seed toxic votes words odd.name"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random words. Each seed produces a different text."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two WORDS",
    "\n\nÄÖ İ 😀 한글 é no break\x00\x1f end \n",
    "It's <|endoftext|>  'S 12  \n\n x　 ",
    "y" * 70_000,
    prose(-1, 70_000),
]


def documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add `CLASHING_COLUMNS` as map columns, a type that no operator could use by mistake."""
    return df.select(
        "*", *[create_map(lit(1), lit(name)).alias(name) for name in CLASHING_COLUMNS]
    )
