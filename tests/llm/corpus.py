"""Synthetic multilingual text, and edge-case rows that every operator must handle.

All content, including the insults, is made up for the tests.
"""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from anchorline.sources.tables import small_table

SYLLABLES = {
    "ka": "ka ri to mu se na ki ro ta shi".split(),
    "vo": "vor gel ung lich ber sch dorf wald pfe ück".split(),
    "ру": "ра мо ск ви де ны ло жи".split(),
}
INSULTS = ("grumbix", "zonkwit", "fleebnor")

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row id key size score weight length offset group tokens source_size target copies draw chunk"
    " node label fingerprint class_id keeps bands vector shard rank capture payload digest original"
    " ids piece start total fold toxic good rates kept n_words passages predicted rejected"
    " LANG_PRED license licenses col __lane"
).split() + ["dotted.name", "back`tick"]


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_insults(text: str, seed: int, count: int = 4) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


LONG_TEXT = generate_text(-1, 220_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !?",
    "́",
    "x",
    "a b c \x1c d\x00e",
    "İß 語 😀 é",
    LONG_TEXT,
]
# Covers null, negative and extreme IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (None, "a text without an id"),
    (None, None),
    (-5, generate_text(-2, 30)),
    (-5, generate_text(-2, 30)),
    (2**63 - 1, generate_text(-3, 30)),
    (2**63 - 1, generate_text(-4, 30)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    return small_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def assert_only_replaced(result: DataFrame, replaced: str = "") -> None:
    """Assert that columns from `with_conflicting_columns` are preserved, except for `replaced`."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved = {
        name for name, value in result.first().asDict().items() if value == "mine"
    }
    assert preserved == {
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced.split()
    }


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
