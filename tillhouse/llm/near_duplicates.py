"""Grouping near duplicates with one-permutation MinHash, banded buckets and star-shaped candidates.

1. Texts with equal shingle sets become one *node*, so any number of copies costs no comparison.
2. In each bucket the lowest node is the *hub*, and the others get one edge to it rather than to each other. The
   edges of a hub, over all bands, form its *star*.
3. Each star is checked on full sets, in blocks of bounded size that all include the hub. Members that are not
   linked to the hub may be linked to each other, so within a block they form further stars.
4. That leaves the links between blocks of a very large star. Members with too many shingles of their own can have
   none, and those of the star's main group need none; the rest meet the other blocks in tiles.

So no link is lost to the size of a bucket, and none is made without an exact check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    apply_text_udf,
    materialize_result,
    unpack_columns,
    with_struct_fields,
    pack_columns,
)
from tillhouse.llm.repeats import find_candidate_runs
from tillhouse.llm.shingles import SKETCH_SCHEMA, SimilarityConfig
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Approximate block size limits, in shingles and in nodes. Whichever is reached first applies.
BLOCK_SHINGLES = 400_000
BLOCK_NODES = 128

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a group of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the lowest id
    in the connected component, and ``kept`` flags that document. Rows with a null id, null text or no words never
    match and are always kept. Duplicate rows get the same result. Different texts with the same id are separate
    documents; if they tie for a component's lowest id, the lower ``text_hash`` is kept. Texts are never truncated.
    """
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(string(text)) AS text_hash",
        "string(text) AS text",
    )
    return materialize_result(
        docs_df.sparkSession, lambda: _build_groups(texts_df, similarity)
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicate_groups` keeps."""
    duplicates_df = (
        find_near_duplicate_groups(docs_df, similarity)
        .filter("NOT kept")
        .select(*_DOCUMENT_KEY)
    )
    packed_df = pack_columns(
        docs_df,
        F.expr("bigint(doc_id) AS doc_id"),
        F.expr("xxhash64(string(text)) AS text_hash"),
    )
    return unpack_columns(
        packed_df.join(duplicates_df, _DOCUMENT_KEY, "anti").dropDuplicates(
            _DOCUMENT_KEY
        )
    )


def _build_groups(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches_df = materialize(
        with_struct_fields(
            texts_df, apply_text_udf(similarity.sketches, SKETCH_SCHEMA, F.col("text"))
        ).drop("text")
    )
    distinct_df = deduplicate_by_key(
        sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0"),
        ["digest"],
        F.struct(*_DOCUMENT_KEY),
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    labelled_df = _with_component_labels(
        nodes_df.drop("buckets"), _find_components(nodes_df, texts_df, similarity)
    )
    members_df = materialize(
        labelled_df.select(
            "digest", "label", F.struct(*_DOCUMENT_KEY).alias("document")
        )
    )
    canonical_df = members_df.groupBy("label").agg(F.min("document").alias("leader"))
    canonical_by_digest_df = lookup_join(members_df, canonical_df, "label").select(
        "digest", "leader"
    )
    return lookup_join(
        sketches_df.drop("buckets"), canonical_by_digest_df, "digest", "left"
    ).selectExpr(
        *_DOCUMENT_KEY,
        "n_shingles",
        "IF(doc_id IS NULL, NULL, coalesce(leader.doc_id, doc_id)) AS component_id",
        "doc_id IS NULL OR leader IS NULL OR leader = struct(doc_id, text_hash) AS kept",
    )


def _with_component_labels(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    return rows.join(components_df, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _find_components(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its component ``label`` for every node that has at least one match."""
    members_df = nodes_df.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    hubs_df = materialize(buckets_df.filter("size > 1").drop("size"))
    stars_df = materialize(
        lookup_join(members_df, hubs_df, "bucket").drop("bucket").distinct()
    )
    candidate_keys_df = nodes_df.join(stars_df, "node", "semi").select(
        "node", *_DOCUMENT_KEY
    )
    candidates_df = materialize(
        texts_df.join(candidate_keys_df, _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
        .select("node", "text")
    )

    large_stars_df = materialize(
        stars_df.groupBy("hub")
        .agg(F.expr(f"{_blocks('true')} AS blocks"))
        .filter("blocks > 1")
    )
    block_expr = "pmod(xxhash64(node), coalesce(blocks, 1)) AS block"
    leaves_df = (
        lookup_join(stars_df, large_stars_df, "hub", "left")
        .filter("node <> hub")
        .selectExpr("node", "hub", block_expr)
    )
    assignments_df = leaves_df.union(
        leaves_df.selectExpr("hub AS node", "hub", "block").distinct()
    ).selectExpr("*", "node AS label")
    components_df = connected_components(
        _verify_candidate_pairs(assignments_df, candidates_df, similarity)
    )
    if large_stars_df.isEmpty():
        return components_df

    large_star_members_df = materialize(
        _with_component_labels(
            lookup_join(stars_df, large_stars_df, "hub", "semi"), components_df
        )
    )
    cross_block_edges_df = _verify_candidate_pairs(
        _assign_comparison_blocks(
            _prune_candidates(large_star_members_df, candidates_df, similarity)
        ),
        candidates_df,
        similarity,
    )
    return connected_components(
        components_df.select("node", "label").toDF("a", "b").union(cross_block_edges_df)
    )


def _blocks(condition: str) -> str:
    """Return a SQL aggregate expression for the number of blocks needed by the nodes that satisfy ``condition``."""
    shingle_blocks_expr = f"sum(IF({condition}, n_shingles, 0)) / {BLOCK_SHINGLES}"
    return f"least(count_if({condition}), ceil(greatest({shingle_blocks_expr}, count_if({condition}) / {BLOCK_NODES})))"


def _verify_candidate_pairs(
    assignments_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified near-duplicate edges within each (``hub``, ``block``) group."""
    blocks = assignments_df.join(candidates_df, "node").groupBy("hub", "block")
    return blocks.applyInArrow(
        lambda block: similarity.links(block), "a bigint, b bigint"
    )


def _prune_candidates(
    members_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members of multi-component stars that share enough shingles with any other members to possibly match."""
    split_stars_df = (
        members_df.groupBy("hub")
        .agg(F.expr("min(label) < max(label) AS divided"))
        .filter("divided")
    )
    members_df = materialize(lookup_join(members_df, split_stars_df, "hub", "semi"))
    total_shingles = (
        members_df.select("node", "n_shingles")
        .distinct()
        .agg(F.sum("n_shingles"))
        .first()[0]
        or 0
    )
    texts_df = candidates_df.join(members_df, "node", "semi").withColumnRenamed(
        "node", "owner"
    )
    runs_df = find_candidate_runs(texts_df, similarity.occurrences, total_shingles)
    counts_df = runs_df.selectExpr(
        "owner AS node",
        "aggregate(runs, 0L, (sum, run) -> sum + run.stop - run.start) AS shared",
    )

    n_shared = F.col("shared")
    n_shingles = F.col("n_shingles")
    eligible_df = materialize(
        members_df.join(counts_df, "node").filter(
            similarity.reached(n_shared, n_shingles, n_shared)
        )
    )
    min_sizes_df = eligible_df.groupBy("hub").agg(F.min(n_shingles).alias("smallest"))
    can_meet_threshold = similarity.reached(
        n_shared, n_shingles, F.greatest(n_shared, "smallest")
    )
    return materialize(
        lookup_join(eligible_df, min_sizes_df, "hub").filter(can_meet_threshold)
    )


def _assign_comparison_blocks(members_df: DataFrame) -> DataFrame:
    """Assign blocks so that each member outside its star's largest component is compared with every other member."""
    largest_components_df = (
        members_df.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(F.expr("max_by(label, count) AS main"))
    )
    flagged_df = materialize(
        lookup_join(members_df, largest_components_df, "hub").withColumn(
            "stray", F.expr("label <> main")
        )
    )
    block_count_exprs = F.expr(f"{_blocks('stray')} AS strays"), F.expr(
        f"{_blocks('NOT stray')} AS rest"
    )
    block_counts_df = flagged_df.groupBy("hub").agg(*block_count_exprs)
    own_block_expr = "IF(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), rest)) AS own"
    other_block_expr = "explode(sequence(0L, strays + IF(stray, rest, 0) - 1)) AS other"
    block_pairs_df = lookup_join(
        flagged_df, block_counts_df.filter("strays > 0"), "hub"
    ).selectExpr("node", "label", "hub", own_block_expr, other_block_expr)
    return block_pairs_df.selectExpr(
        "node",
        "label",
        "hub",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS block",
    )
