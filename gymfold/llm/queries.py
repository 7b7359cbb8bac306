"""Predefined reports over a corpus folder, each running one operator with production settings.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding,
label). Web crawls also include ``captures`` (url, fetched_at) and ``url_lists`` (list_name,
pattern, action, listed_at).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size, sort_array

from gymfold.llm.byte_bpe import Vocabulary, round_trip
from gymfold.llm.corpus import Folder, is_held_out, read_table
from gymfold.llm.decontamination import find_contamination
from gymfold.llm.divergence import source_divergence
from gymfold.llm.embedding_dedup import near_duplicate_vectors
from gymfold.llm.fill_in_middle import fill_in_middle, restore_text
from gymfold.llm.language import identify_language, train_language_model
from gymfold.llm.licenses import scan_licenses
from gymfold.llm.line_dedup import remove_repeated_lines
from gymfold.llm.near_dedup import near_duplicate_groups
from gymfold.llm.neighbours import nearest_neighbours
from gymfold.llm.quality import score_quality, train_quality
from gymfold.llm.toxicity import score_toxicity, train_toxicity
from gymfold.llm.url_filter import classify_captures

TOXICITY_THRESHOLD = 0.5
# Below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_training_labels(spark, folder))
    return _to_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_training_labels(spark, folder))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def duplicate_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 85% 5-word shingle overlap."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def duplicate_embeddings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster near-duplicate vectors, linking those with the same label and cosine >= 0.93."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.93
    )


def deduplicated_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove document lines that have at least 80% word overlap with an earlier line."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, percent=80)


def document_licenses(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's licenses and matching sentence ids as comma-separated lists."""
    matches = scan_licenses(read_table(spark, folder, "documents"))
    return matches.withColumns(
        {c: array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def benchmark_overlap(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def listed_captures(spark: SparkSession, folder: Folder) -> DataFrame:
    """Classify each capture against the URL list entries in effect at its fetch time."""
    return classify_captures(
        *(read_table(spark, folder, name) for name in ("captures", "url_lists"))
    )


def token_digests(
    spark: SparkSession, folder: Folder, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return round_trip(docs, load_standard_vocabulary(tokenizer_dir)).select(
        "doc_id", *round_trip_digest_columns()
    )


def infilling_digests(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's FIM split points and format, with output and restored text digests."""
    outputs = fill_in_middle(read_table(spark, folder, "documents"))
    to_hash = {"output_sha256": col("output"), "restored_sha256": restore_text()}
    return outputs.withColumns(
        {n: sha2(text, 256) for n, text in to_hash.items()}
    ).drop("output")


def divergent_sources(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report each source's divergence from others in its language and its overrepresented terms."""
    return source_divergence(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each id that is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def round_trip_digest_columns() -> list[Column]:
    """Return token count and digest expressions for the output of ``round_trip``."""
    return [
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def load_standard_vocabulary(tokenizer_dir: Folder | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def read_training_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
