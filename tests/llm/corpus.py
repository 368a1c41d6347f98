"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit

from tests.support.frames import create_df

SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\n\nTwo  words\x0b\n",
    "É é ß   🔑 K \0 x y",
]
# Names that the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    fields own cut key row removal overlap earlier features rating calibrated chances ruling visit epoch_no
    line words arguments value content payload _fields dotted.name""".split()

_FUNCTION_WORDS = "the of and a to in is it on as".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wen ler ston".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with about 40% function words."""
    words = []
    for _ in range(n_words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [20, 1, 2])[0])
    return " ".join(words)


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_df(spark, records, SCHEMA)


def add_conflicting_columns(df: DataFrame, *overwritten_cols: str) -> DataFrame:
    """Add :data:`CONFLICTING_COLUMNS`, plus any columns that the operator is expected to overwrite."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *overwritten_cols]}
    )


def filter_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Keep the rows whose :data:`CONFLICTING_COLUMNS` are unchanged, then drop those columns."""
    is_unchanged = array(
        *(col(f"`{name}`") for name in CONFLICTING_COLUMNS)
    ) == array_repeat(lit("mine"), len(CONFLICTING_COLUMNS))
    return df.filter(is_unchanged).drop(*CONFLICTING_COLUMNS)
