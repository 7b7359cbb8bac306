"""Near-duplicate detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each
matches between two documents with probability equal to their Jaccard similarity, so a signature
needs half the hashing of MinHash and has slightly lower variance. Documents that match on a whole
band of the signature share an LSH bucket.

The pairs within a bucket are never enumerated. Identical sets are deduplicated first. Each bucket's
members are then verified against its hub, the most representative member, which links a group of
near-duplicates in linear time. If a bucket still spans several clusters, an exact prefix-filter
join finds all links between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    max_by,
    row_number,
    struct,
)

from gymfold.llm import prefix_filter
from gymfold.llm.corpus import map_texts
from gymfold.llm.prefix_filter import candidate_pairs, similar_pairs
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.summaries import bloom_prefilter
from gymfold.llm.words import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    ngram_hashes,
    mix64,
    split_words,
)
from gymfold.operators.components import connected_components, relabel
from gymfold.operators.joins import lookup, salted_lookup
from gymfold.sources.scratch import self_contained, stage


@self_contained
def near_duplicate_groups(
    docs: DataFrame,
    *,
    percent: int = 80,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    The whole ``text`` is split into words on whitespace, with A-Z lower-cased. A text with fewer
    than ``shingle_words`` words is a single shingle. Every link is verified on the full sets of
    64-bit shingle hashes. With the default bands, the false negative rate is 1 in 17,000 for pairs
    at exactly 80 percent similarity, and 1 in 4 million at 85 percent.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in its connected
    component) and ``kept`` (true if that is the row's own ID). Null or blank texts never match.
    Rows with a null ID never match either, and are kept. Rows with the same ID share their links.
    Other columns are ignored.
    """
    prefix_filter.validate_percent(percent)
    docs = docs.select("doc_id", "text")
    sketches = stage(_compute_sketches(docs, shingle_words, bands, band_size))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    aggregations = F.min("doc_id").alias("first_id"), any_value("buckets").alias(
        "buckets"
    )
    distinct_sketches = stage(valid_sketches.groupBy("id", "check").agg(*aggregations))
    exact_matches = salted_lookup(
        valid_sketches,
        distinct_sketches.drop("buckets"),
        "id",
        "check",
        spread_by=["doc_id"],
    )

    members = stage(_shared_buckets(distinct_sketches))
    candidate_ids = stage(members.select(col("first_id").alias("doc_id")).distinct())
    candidate_docs = bloom_prefilter(docs, candidate_ids, "doc_id").join(
        candidate_ids, "doc_id", "left_semi"
    )
    shingle_sets = stage(
        _shingle_sets(candidate_docs, shingle_words).dropDuplicates(["id"])
    )
    hub_pairs = (
        members.where("id != other_id").select("id", "other_id", "appeal").distinct()
    )
    hub_links = stage(similar_pairs(hub_pairs, shingle_sets, percent))
    cross_cluster_links = _find_cross_cluster_links(
        _unresolved_bucket_members(members, hub_links), shingle_sets, percent
    )

    links = hub_links.unionByName(cross_cluster_links, allowMissingColumns=True).select(
        "doc_id", "other_doc_id"
    )
    labels = connected_components(
        links.union(exact_matches.select("doc_id", "first_id")).toDF("a", "b")
    )
    rows = sketches.select("doc_id", "n_shingles", col("doc_id").alias("component_id"))
    return relabel(rows, "component_id", labels).select(
        *rows.columns, expr("doc_id <=> component_id").alias("kept")
    )


def hash_shingles(texts: pa.StringArray, size: int) -> RaggedArray:
    word_hashes = split_words(texts, NOT_SPACE).hashes()
    is_complete = word_hashes.remaining >= word_hashes.spread(
        np.minimum(word_hashes.sizes, size)
    )
    return ngram_hashes(word_hashes, size).where(is_complete).distinct()


def min_max_signatures(shingles: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return one signature column per set: the minimum under each permutation, then the maxima."""
    values = shingles.values.astype(np.uint32)
    seeds = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).view(np.uint32)
    signatures = np.empty((2, num_permutations, len(shingles)), np.uint64)
    for i, (multiplier, offset) in enumerate(seeds.reshape(-1, 2)):
        permuted = shingles.like(values * (multiplier | 1) + offset)
        signatures[:, i] = permuted.reduce(np.minimum), permuted.reduce(np.maximum)
    return signatures.reshape(2 * num_permutations, -1)


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Compute each set's size, LSH buckets and 128-bit fingerprint (``id`` and ``check``)."""
    signature_length = bands * band_size

    def sketch_batch(texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        shingles = hash_shingles(texts, shingle_words)
        signatures = min_max_signatures(shingles, (signature_length + 1) // 2)[
            :signature_length
        ].T
        positional_hashes = mix64(
            signatures + (np.arange(signature_length, dtype=np.uint64) << 32)
        )
        band_keys = positional_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
        buckets = RaggedArray.of_sizes(band_keys, np.full(len(texts), bands)).to_arrow()
        checksum = _fingerprint(shingles.like(mix64(shingles.values)))
        return [shingles.sizes, _fingerprint(shingles), checksum, buckets]

    return map_texts(
        docs, sketch_batch, "n_shingles long, id long, check long, buckets array<long>"
    )


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        shingles = hash_shingles(texts, shingle_words)
        return [
            _fingerprint(shingles),
            shingles.like(shingles.values.view(np.int64)).to_arrow(),
        ]

    return map_texts(docs, shingle_batch, "id long, tokens array<long>")


def _fingerprint(shingles: RaggedArray) -> np.ndarray:
    return shingles.reduce(np.add).view(np.int64)


def _shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more sets, with the bucket's hub as ``other_id``.

    The hub is the member with the highest ``appeal``, the total size of all its shared buckets.
    In a group of edited copies, this is the original or the copy closest to it.
    """
    assignments = distinct_sketches.select(
        "id", "first_id", explode("buckets").alias("bucket")
    )
    bucket_sizes = assignments.groupBy("bucket").count().where("count > 1")
    collisions = lookup(assignments, bucket_sizes, "bucket", how="inner")
    members = stage(
        collisions.withColumn("meetings", F.sum("count").over(Window.partitionBy("id")))
    )
    hub = F.max(struct(col("meetings").alias("appeal"), col("id").alias("other_id")))
    hubs = members.groupBy("bucket").agg(hub.alias("hub")).select("bucket", "hub.*")
    return salted_lookup(members, hubs, "bucket", spread_by=["id"], how="inner")


def _unresolved_bucket_members(members: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Return sets that share a bucket with another cluster and haven't been verified against it.

    A set's cluster (``side``) is the highest-ranked hub it links to, or its own ID if it has none.
    """
    best_hub = max_by("other_id", struct("appeal", "other_id"))
    hub_assignments = hub_links.groupBy("id").agg(best_hub.alias("hub"))
    non_hub_members = members.where("id != other_id AND count > 2").join(
        hub_assignments, "id", "left"
    )
    non_hub_members = non_hub_members.select(
        "bucket", "id", coalesce("hub", "id").alias("side")
    )
    bucket_flags = non_hub_members.groupBy("bucket").agg(
        (F.min("side") < F.max("side")).alias("divided")
    )
    unresolved = lookup(
        non_hub_members, bucket_flags.where("divided"), "bucket", how="left_semi"
    )
    return unresolved.select("id", "side").distinct()


def _find_cross_cluster_links(
    cluster_assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    sets_with_parity = stage(
        prefix_filter.with_parity(
            shingle_sets.join(cluster_assignments, "id"), "tokens"
        )
    )
    tokens = sets_with_parity.withColumn("size", F.size("tokens")).select(
        "id",
        "side",
        "size",
        *prefix_filter.PARITY_COLUMNS,
        explode_outer("tokens").alias("token"),
    )
    tokens_with_counts = lookup(
        tokens, tokens.groupBy("token").count(), "token", how="inner"
    )
    frequency_window = Window.partitionBy("id").orderBy("count", "token")
    entries = stage(
        tokens_with_counts.withColumn(
            "position", row_number().over(frequency_window) - 1
        )
        .where(
            (col("position") < prefix_filter.prefix_length(percent))
            & (col("count") > 1)
        )
        .select(*tokens.columns, prefix_filter.reach(percent))
    )
    # Exclude each token's largest cluster from the probe side to avoid joining it with itself.
    cluster_sizes = entries.groupBy("token", "side").count()
    largest_clusters = cluster_sizes.groupBy("token").agg(
        F.max(struct("count", "side")).side.alias("main")
    )
    probes = lookup(entries, largest_clusters, "token", how="inner").where(
        "side != main"
    )
    is_cross_cluster = expr("side < other_side OR other_side = main")
    return similar_pairs(
        candidate_pairs(probes, entries, is_cross_cluster, percent),
        sets_with_parity,
        percent,
    )
