"""Queries that run each operator with production settings over a full table in a data directory.

    documents   doc_id, text, lang, source
    labels      doc_id, quality, toxic (0 or 1, for some documents)
    embeddings  vec_id, embedding
    pages       page_id, url, html

Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from anchorline.llm import (
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    token_files,
    toxicity,
    warc,
)
from anchorline.llm.tokenizer import Encoding
from anchorline.sources.tables import table_path
from anchorline.sources.workspace import materialize, new_temp_path

SEQUENCE_LENGTH = 2048
WORD_ENDS = '.,:;!?)"\n'
NUM_NEIGHBOURS = 10
MIX_OPTIONS = {
    "weights": mixing.cyclic_weights((3, 1, 2)),
    "budget_share": 1.5,
    "max_epochs": 2,
}


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def sequence_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Return the encoding used for packed training sequences."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return Encoding(tokenizer_file, end_id=0, word_ends=WORD_ENDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (25%) is excluded from training."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _is_in_fold(2, folds=4))
    model = language.fit_language_model(docs.filter(~docs.held_out))
    return language.identify_language(docs, model).drop("text", "lang")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    licenses_df = licenses.scan_licenses(_read_texts(spark, data_dir))
    return licenses_df.select(
        "doc_id", "license", "licenses", "categories", "sentence_ids"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read back each document's position and checksum."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    encoding = Encoding(tokenizer_file, end_id=2, word_ends=WORD_ENDS)
    output_dir = new_temp_path(spark, "token-files")
    token_files.write_token_files(_read_texts(spark, data_dir), output_dir, encoding)
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = _read_texts(spark, data_dir)
    encoding = sequence_encoding(tokenizer_dir)
    return packing.pack_documents(docs, encoding, SEQUENCE_LENGTH, keep_ids=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages.

    Labels in the `held_out` fold (20%) are excluded from training.
    """
    held_out = _is_in_fold(0, folds=5)
    docs = _read_texts(spark, data_dir)
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").filter(
        ~held_out
    )
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.duplicate_classes(_read_texts(spark, data_dir)).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each vector whose id is a multiple of 100."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    queries = vectors.filter("vec_id % 100 = 0")
    forest = neighbours.build_forest(vectors)
    params = neighbours.tune_search_params(forest, queries, NUM_NEIGHBOURS)
    neighbours_df = neighbours.find_nearest_neighbours(
        forest, queries, NUM_NEIGHBOURS, params
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to include in a data mix 1.5 times the corpus size."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "source")
    plan_df = mixing.plan_mix(docs, **MIX_OPTIONS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, then read back record metadata via the merged index."""
    output_dir = new_temp_path(spark, "archive")
    warc.write_archive(
        read_columns(spark, data_dir, "pages", "page_id", "url", "html"), output_dir
    )
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    statistics = quality.add_rule_statistics(_read_texts(spark, data_dir)).drop("text")
    statistics = materialize(statistics, "rule-statistics")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    scored_df = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, labels)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
