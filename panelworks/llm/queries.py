"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    search,
    sharding,
    toxicity,
)
from panelworks.llm.warc import WarcCollection
from panelworks.sources.datasets import get_table_path
from panelworks.workspace import new_folder_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE rank file from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantizing components to steps of 1/1024."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(1024 * component.cast("double"))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return search.top_k_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count, at a Jaccard threshold of 0.9 on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard.similar_documents(
        documents, jaccard.SimilarityConfig(shingle_words=3, threshold=0.9)
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents into 2,048-token training sequences, write them and read them back."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    layout = packing.SequenceLayout(end_id=len(vocabulary.tokens))
    return packing.pack_texts(
        documents, vocabulary, layout, output_dir or new_folder_path(spark, "sequences")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the limits for its language and source."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_columns, "broken_rules")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix of 150% of the corpus, with round-robin source weights 5, 2, 1."""
    mixed = standard_mix(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def standard_mix(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return mixing.mix_sources(
        documents, mixing.cyclic_weights(5, 2, 1), volume=1.5, max_copies=2, keep=keep
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using context trees fitted on the two-thirds training split."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout(), "text", "lang"
    )
    model = language.fit_languages(documents.filter("NOT held_out"))
    return language.identify_languages(documents.drop("lang"), model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity using a model fitted on up to 4,000 training-split documents per label."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout(), "text"
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    model = toxicity.fit_toxicity(
        toxicity.labelled_sample(documents, labels, per_label=4000)
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.7D) AS predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating exact duplicates where they fit."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", "text", F.zeroifnull(F.crc32("text")).alias("text_crc32")
    )
    assignments = sharding.assign_shards(
        documents,
        sharding.link_exact_duplicates(documents),
        shards=8,
        keep=["doc_id", "text_crc32"],
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, duplicates as revisit records, and return metadata read back via the index."""
    collection = WarcCollection(spark, output_dir or new_folder_path(spark, "warc"))
    collection.write(read_corpus_table(spark, data_dir, "pages"))
    return collection.read_pages().selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(
        documents, load_multilingual_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(array_size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _is_holdout() -> Column:
    """Flag a deterministic third of the document ids as the holdout set for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")
