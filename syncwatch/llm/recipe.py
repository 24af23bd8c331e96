"""Inputs and production settings shared by the predefined queries and the pipeline."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.llm.mixing import Mix, MixSettings
from syncwatch.llm.packing import pack_documents
from syncwatch.llm.quality_classifier import QualityClassifier
from syncwatch.llm.tokenizing import TextEncoder, get_tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that selects the third of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on `docs` with the labels in `data_dir`, excluding held-out ones."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def plan_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the total word count, cycling through source weights 3, 1 and 2."""
    return Mix.plan(
        docs,
        lambda sources: [*islice(cycle(SOURCE_WEIGHTS), len(sources))],
        MIX_SETTINGS,
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    encoder = TextEncoder(get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pack_documents(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
