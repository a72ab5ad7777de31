"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns, whatever they are. Empty input produces empty output,
and nulls in columns other than ``text`` are passed through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import jobs, line_quality, secret_scan, toxicity
from playmart.llm.corpus import SHUFFLE_CLEANUP_CONF, read_table
from playmart.llm.near_duplicates import NearDuplicates
from playmart.session import build_session, session_settings
from playmart.storage import ManagedFolders, new_scratch_path, scratch_scope


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or lose too much text."""
    return line_quality.clean_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Documents with no words are all kept."""
    return NearDuplicates(docs).survivors()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each detected secret without dropping any documents."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training sequence segments. Null text yields only the end-of-document token."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch storage. The stage's temporary data
    and the previous stage's output are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = ManagedFolders()
    for name, stage in STAGES:
        output_dir = stage_outputs.make(new_scratch_path(spark, name))
        with scratch_scope(spark), session_settings(spark, SHUFFLE_CLEANUP_CONF):
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir.uri)
        docs = spark.read.parquet(output_dir.uri)
        stage_outputs.keep_newest(1)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
