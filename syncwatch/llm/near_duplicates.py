"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text and deduplicate texts with identical shingle sets.
2. Find overlapping sketches with an inverted index and prefix filtering. A sketch that must share
   m of its k values is indexed only under its k - m + 1 rarest, so common phrases and boilerplate
   are rarely indexed. Sketches that overlap, directly or transitively, form a *cluster*.
3. Compare the texts within each cluster. Filter candidate pairs by the union-sketch estimate,
   verify the rest by exact Jaccard similarity, and compute connected components of the result.

Posting lists and clusters are never truncated or expanded into all pairs: see `linking`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.functions.rows import top_n_per_key
from syncwatch.llm.batches import with_text_columns
from syncwatch.llm.components import connected_components
from syncwatch.llm.frames import prepare_join_side
from syncwatch.llm.linking import link_within_groups
from syncwatch.llm.sketches import SKETCH_COLUMNS, SimilaritySettings
from syncwatch.scratch import checkpoint_dataframe

BLOCK_SHINGLES = 400_000

# Fixed weight that each posting or text adds to a block, on top of a text's shingle count.
_ROW_OVERHEAD_WEIGHT = 200


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its smallest `id` and a unique `set_no`."""
    sketch_aggs = [
        F.first(name).alias(name) for name in SKETCH_COLUMNS if name != "fingerprint"
    ]
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    shingle_sets = valid_sketches.groupBy("fingerprint").agg(
        F.min("id").alias("id"), *sketch_aggs
    )
    return checkpoint_dataframe(
        shingle_sets.withColumn("set_no", F.monotonically_increasing_id())
    )


def _build_inverted_index(shingle_sets: DataFrame) -> DataFrame:
    """Build postings for each sketch's rarest values, with the value as `group`.

    Values unique to one sketch are the rarest of all. They count towards the prefix length but
    need no posting list.
    """
    values = shingle_sets.select("set_no", F.explode("sketch").alias("value"))
    frequencies, _ = prepare_join_side(
        values.groupBy("value").count().filter("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    shared_values = (
        values.join(frequencies, "value")
        .groupBy("set_no")
        .agg(rarest_first.alias("shared"))
    )
    prefix_length = F.size("shared") - F.col("min_overlap") + 1
    candidates = shared_values.join(shingle_sets, "set_no").filter(prefix_length > 0)
    prefix = F.slice("shared", 1, prefix_length.cast("int")).alias("rarest")
    candidates = checkpoint_dataframe(
        candidates.select("id", "n_shingles", "bitmap", prefix)
    )
    postings = candidates.withColumns(
        {"group": F.explode("rarest"), "weight": F.lit(_ROW_OVERHEAD_WEIGHT)}
    )
    return postings.drop("rarest")


def _get_candidate_texts(
    texts: DataFrame, shingle_sets: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Return the distinct texts of ids that overlap another id, with their cluster as `group`."""
    components = connected_components(overlaps)
    clusters = components.union(components.select("label", "label").distinct()).toDF(
        "id", "group"
    )
    weight = F.sum(F.col("n_shingles") + _ROW_OVERHEAD_WEIGHT).alias("weight")
    members, _ = prepare_join_side(
        clusters.join(shingle_sets, "id").groupBy("id", "group").agg(weight)
    )
    return checkpoint_dataframe(
        texts.join(members, "id").filter(F.col("text").rlike(r"\S")).distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Shingles are word n-grams over the full text, with A-Z lowercased. Near duplicates are grouped
    into connected components. The smallest document id in a component is its `component_id`, and
    that document is kept. The similarity threshold is inclusive.

    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document, which can match through any of its texts. Rows with a null id are kept and have no
    component. Other columns are ignored.

    Args:
        block_shingles: Approximate number of shingles per task block. Does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = with_text_columns(texts, settings.sketch, SKETCH_COLUMNS)
    sketches = checkpoint_dataframe(sketched.drop("text"))
    shingle_sets = _deduplicate_shingle_sets(sketches)
    overlaps = link_within_groups(
        _build_inverted_index(shingle_sets), settings.may_overlap, block_shingles
    )
    candidates = _get_candidate_texts(texts, shingle_sets, overlaps)
    verified_edges = link_within_groups(candidates, settings.verify, block_shingles)
    exact_matches = sketches.join(
        shingle_sets.select("fingerprint", F.col("id").alias("label")), "fingerprint"
    )
    components = connected_components(
        verified_edges.union(exact_matches.select("id", "label"))
    )
    component_id = F.coalesce("label", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("label").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per component, plus all rows with a null id. Columns are unchanged.

    If a kept id has several rows, one whose text sorts first is retained.
    """
    results = find_near_duplicates(docs, settings).filter("doc_id IS NOT NULL")
    id_counts = results.groupBy("doc_id", "kept").count()
    affected_ids, _ = prepare_join_side(id_counts.filter("NOT kept OR count > 1"))
    unaffected_docs = docs.join(affected_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_id_docs = docs.join(
        affected_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    row_structs = duplicate_id_docs.select(F.struct("*").alias("row"))
    deduplicated = top_n_per_key(
        row_structs, ["row.doc_id"], [F.asc_nulls_last("row.text")]
    )
    # The joins move `doc_id` to the front. Starting from `docs.limit(0)` restores the column order.
    return (
        docs.limit(0)
        .unionByName(unaffected_docs)
        .unionByName(deduplicated.select("row.*"))
    )
