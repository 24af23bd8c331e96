"""Queries that apply each corpus operator to a full table and return an auditable result.

The data directory contains the `documents`, `labels` and `embeddings` tables. Large outputs, such
as token ids, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.llm import recipe
from syncwatch.llm.near_duplicates import find_near_duplicates
from syncwatch.llm.quality_rules import clean_documents
from syncwatch.llm.recipe import read_table
from syncwatch.llm.search import quantize, top_inner_products
from syncwatch.llm.secret_scan import STRONG_DETECTORS, find_secrets
from syncwatch.llm.sharding import ShardTree, stored_size
from syncwatch.llm.sketches import SimilaritySettings
from syncwatch.llm.token_store import TokenStore
from syncwatch.llm.tokenizing import TextEncoder, get_tokenizer_path
from syncwatch.scratch import checkpoint_dataframe, create_scratch_dir


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Held-out labels are excluded from training."""
    docs = _read_texts(spark, data_dir)
    scored_df = recipe.fit_classifier(docs, data_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and line-removal counts."""
    return clean_documents(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
        F.crc32("clean_text").alias("clean_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking at bigram Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilaritySettings(shingle_words=2)
    )


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 byte-balanced shards, split by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    # Scan the texts only once: the tree needs just their sizes and a checksum to distinguish them.
    size = stored_size().alias("size")
    checksum = F.zeroifnull(F.crc32("text")).alias("text_crc32")
    metadata_df = checkpoint_dataframe(
        docs.select("doc_id", "lang", "source", size, checksum)
    )
    tree = ShardTree.fit(
        metadata_df,
        ["lang", "source", "size"],
        shards=40,
        size=F.col("size"),
        identity=["doc_id", "text_crc32"],
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return tree.place(metadata_df).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through a compressed token store in a scratch directory."""
    encoder = TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    store = TokenStore.write(
        _read_texts(spark, data_dir), create_scratch_dir(spark, "tokens"), encoder
    )
    tokens_df = store.read(store.index(spark))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document."""
    usage_df = recipe.plan_mix(read_table(spark, data_dir, "documents")).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the strong matches."""
    strong_spans = F.filter("spans", lambda span: ~span["is_weak"])
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            _count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in STRONG_DETECTORS
        ),
        F.sha2(_format_spans(strong_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    pieces_df = recipe.pack_for_training(_read_texts(spark, data_dir))
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
