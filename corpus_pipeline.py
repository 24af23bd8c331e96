"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its result
is written to Parquet and read back, so no stage is recomputed.

    spark-submit corpus_pipeline.py <inputs> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.files import glob
from syncwatch.llm import recipe
from syncwatch.llm.near_duplicates import drop_near_duplicates
from syncwatch.llm.secret_scan import redact_secrets
from syncwatch.scratch import create_scratch_dir
from syncwatch.session import create_session_builder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return recipe.fit_classifier(docs, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows are collapsed into one. Texts with no words and rows with no id are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards.

    Oversampled documents keep their id. Null counts as a source. Texts with no words are dropped.
    """
    return recipe.plan_mix(docs).apply(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments and assign them positions in training sequences.

    Duplicate rows are packed separately. A null or empty text yields only the EOS token.
    """
    return recipe.pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Args:
        output_dir: Parent directory of the stage outputs; defaults to a scratch directory.
            Stages already completed there are skipped, so an interrupted run can resume.
    """
    output_dir = output_dir or create_scratch_dir(spark, "pipeline")
    docs = recipe.read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output_dir}/{stage_number}-{name}"
        if not glob(spark, f"{stage_dir}/*/_SUCCESS"):
            attempt = len(glob(spark, f"{stage_dir}/*"))
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/attempt-{attempt}")
        docs = spark.read.parquet(
            glob(spark, f"{stage_dir}/*/_SUCCESS")[0].removesuffix("/_SUCCESS")
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(),
        arguments.inputs,
        arguments.output,
    )
