"""Build a tokenized training mix from raw documents: language ID, quality filtering, deduplication, mixing and BPE.

Each stage consumes the full output of the previous one. Its result is materialized to shared storage and
read back, so losing an executor never triggers recomputation of earlier stages.

No stage truncates long texts, and empty input produces empty output. All stages but the last return their
input columns unchanged, including extra columns whose names collide with an operator's output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import bpe, jaccard, language, mixing, quality
from panelworks.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from panelworks.llm.queries import (
    load_multilingual_vocabulary,
    read_corpus_table,
    standard_mix,
)
from panelworks.workspace import save

MIN_LANGUAGE_SCORE = 0.9


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or can't be confidently classified as one of the corpus's languages.

    Null and empty texts are dropped, as are texts where two languages tie. Classification uses only the text,
    so duplicate rows get the same result, and a null id, language or source doesn't exclude a row. A corpus
    with no language labels is treated as monolingual.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        model = language.fit_languages(
            docs.select("text", F.lit(language.UNDETERMINED).alias("lang"))
        )
    identified_df = language.identify_languages(_wrap_original_row(docs, "text"), model)
    return unpack_passthrough_columns(
        identified_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    )


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts fail the minimum word count; a text exactly at a threshold passes. A null language or
    source forms its own group. Ids, null or not, are ignored, so duplicate rows get the same result.
    """
    return unpack_passthrough_columns(
        quality.evaluate_quality(
            _wrap_original_row(docs, "text", "lang", "source")
        ).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Two documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Null ids sort
    last, ties on id are broken by a hash of the text, and duplicate rows are kept once. Null and blank texts
    never match and are all kept. Language and source are ignored.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; each document appears zero, one or two times.

    Null and blank texts have no words and are dropped. A null source sorts last, and a null id
    or language has no effect. Duplicate rows are sampled as separate documents, so only some may be selected.
    """
    mixed_df = standard_mix(
        _wrap_original_row(docs, "doc_id", "text", "source"), keep=["carried"]
    )
    return unpack_passthrough_columns(mixing.explode_copies(mixed_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count, ``n_tokens``.

    A null or empty text has no tokens. Every row is encoded, including duplicates and rows with other nulls.
    Tied BPE merges apply leftmost first. Other columns are preserved unless they share an output column's name.
    """
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_well_formed),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = save(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = result.frame, result
    return docs


def _wrap_original_row(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``input_columns`` plus a packed copy of the row that an operator's output columns can't overwrite."""
    return docs.select(pack_passthrough_columns(docs.columns), *input_columns)
