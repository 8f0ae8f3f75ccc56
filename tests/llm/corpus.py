"""A small, entirely synthetic test corpus covering edge cases."""

import random
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row row_id size n place kept quality tie start held_out host _lane".split()
)

_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "a"


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, n_different: int = 3000, prefix: str = "w"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{int(n_different ** rng.random())}" for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    passage = generate_text(1, 60)
    original = generate_text(2, 200)
    return [
        *[
            Document(100 + n, generate_text(100 + n, 20 + 7 * n), source="abc"[n % 3])
            for n in range(24)
        ],
        Document(1, None),
        Document(2, ""),
        Document(3, " \t\n\v\f\r"),
        Document(4, "one"),
        Document(5, "One  TWO", None, None),
        Document(6, "one two\n", None, None),
        Document(7, "Éa b c \x00 \x1c İ 😀😀 \x85 <|endoftext|> it's   12.5,x"),
        Document(8, f"{generate_text(3, 60_000)}\n{passage}", source="é"),
        Document(9, "x" * 30_000 + " " + "x" * 29_999 + "y"),
        Document(10, f"{passage}\r\n{generate_text(4, 50)}", source="Z"),
        Document(11, "la " * 90),
        Document(12, "tic tac " * 50),
        Document(-13, original),
        Document(2**62, original.upper()),
        Document(15, apply_random_edits(original, 5, 2)),
        Document(16, generate_text(6, 70)),
        Document(16, generate_text(6, 70)),
        Document(17, generate_text(7, 50)),
        Document(17, generate_text(8, 50), source=""),
        Document(None, generate_text(9, 50)),
        Document(None, original),
        Document(None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, documents: list[Document]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, SCHEMA, documents).repartition(3))
