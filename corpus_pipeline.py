"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenise.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark. Every stage except the last preserves its input columns, regardless of
their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit, struct, when

from gymfold.llm.byte_bpe import round_trip
from gymfold.llm.corpus import Folder, read_table
from gymfold.llm.decontamination import find_contamination
from gymfold.llm.line_dedup import remove_repeated_lines
from gymfold.llm.near_dedup import near_duplicate_groups
from gymfold.llm.quality import score_quality, train_quality
from gymfold.llm.queries import (
    QUALITY_THRESHOLD,
    round_trip_digest_columns,
    load_standard_vocabulary,
    read_training_labels,
)
from gymfold.llm.summaries import might_contain
from gymfold.sources.scratch import stage


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that score below the quality classifier's threshold.

    Null text is scored as empty, and long text is not truncated. Duplicate rows get the same result.
    """
    model = train_quality(docs, read_training_labels(spark, sf_dir))
    scored = score_quality(_pack_columns(docs), model, keep=["text", "rest"])
    return _unpack_columns(scored.where(col("score") >= QUALITY_THRESHOLD))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that have no lines left.

    Documents that were already null or blank are kept, and ``n_chars`` is updated for shortened
    text. Long texts and lines are not truncated. Rows with the same id and text get the same result.
    """
    cleaned = remove_repeated_lines(_pack_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("rest.n_chars")
        )
        cleaned = cleaned.withColumn("rest", col("rest").withField("n_chars", length))
    return _unpack_columns(cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and deduplicate rows by id and text.

    Near-duplicates share 80 percent of their five-word shingles, computed over the full text.
    Documents with no words or no id are not grouped and are always kept.
    """
    grouped_by_id = near_duplicate_groups(docs, percent=80).groupBy("doc_id")
    dedup_status = grouped_by_id.agg(
        every("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = stage(dedup_status.where("NOT kept OR rows > 1"))
    candidates, unaffected = _split_by_id(_pack_columns(docs), duplicate_ids)
    retained_docs = candidates.join(duplicate_ids.where("NOT kept"), "doc_id", "anti")
    return _unpack_columns(
        unaffected.unionByName(retained_docs.dropDuplicates(["doc_id", "text"]))
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that contain benchmark text, along with all rows that share their id.

    Long text is searched in full. Documents with null or empty text are kept.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = stage(contamination.where("n_hit > 0").select("doc_id"))
    candidates, unaffected = _split_by_id(_pack_columns(docs), contaminated_ids)
    clean_docs = candidates.join(
        contaminated_ids.toDF("hit_id"), expr("doc_id <=> hit_id"), "anti"
    )
    return _unpack_columns(unaffected.union(clean_docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Return each row's tokens as ``packed_ids``, along with their digests.

    Null or empty text produces no tokens, and long text is not truncated. Duplicate input rows each
    produce an output row.
    """
    return round_trip(docs, load_standard_vocabulary()).select(
        "doc_id", *round_trip_digest_columns(), "packed_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in the ``rest`` struct so operator outputs cannot overwrite them."""
    original_columns = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", original_columns.alias("rest"))


def _split_by_id(docs: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``doc_ids`` and the rest, which need no shuffle."""
    is_candidate = might_contain(doc_ids, "doc_id")
    return docs.where(is_candidate), docs.where(~is_candidate)


def _unpack_columns(packed: DataFrame) -> DataFrame:
    row_struct = col("rest").withField("text", col("text"))
    return packed.select(row_struct.alias("row")).select("row.*")
