"""Small test corpora. All words, including insults, are synthetic or were chosen for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "north": ["ka", "rik", "sten", "holm", "vå", "bjø", "ul", "fen"],
    "south": ["la", "mi", "ño", "ra", "sol", "que", "ci", "do"],
    "east": ["жи", "ра", "но", "ст", "ми", "ко", "ва", "лу"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    " Two  words\n",
    "12 34 -- !!",
    "no break here \x1c\x85 \x00 nul",
    "日本語の文 😀😀 é ÉCOLE École",
    "a b c a b c a b c\n\na b c\n \n \nx\r\nx\nx",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="north"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def table(spark, schema, records, partitions=3):
    """Create a DataFrame from tuples in ``schema`` order; missing trailing values are null."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(partitions)


def documents(spark, records, partitions=3):
    return table(spark, DOCUMENT_SCHEMA, records, partitions)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's internal and output columns, plus one that needs escaping."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*names, "carried", "row", "a.b`c")),
    )


def records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in records(df)}
