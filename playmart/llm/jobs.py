"""Jobs that run each operator on a full corpus table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from playmart.llm import (
    licenses,
    line_quality,
    neighbours,
    packing,
    secret_scan,
    token_files,
    toxicity,
    warc,
)
from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.corpus import read_table
from playmart.llm.near_duplicates import NearDuplicates
from playmart.llm.tokenizing import tokenize, vocabulary_path
from playmart.operators.sizes import repartition_if_small
from playmart.storage import new_scratch_path

FOLDS = 5


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, step: int = 50, scale: int = 256
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each vector whose id is divisible by ``step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"),
        neighbours.quantize("embedding", scale).alias("vector"),
    )
    queries = vectors.filter(col("id") % step == 0)
    return neighbours.find_top_inner_products(queries, vectors, k).withColumnRenamed(
        "id", "vec_id"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    round_trips = repartition_if_small(_read_documents(spark, data_dir)).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return NearDuplicates(_read_documents(spark, data_dir)).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scores = toxicity.score_documents(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter after line-level cleaning."""
    return line_quality.assess_documents(_read_documents(spark, data_dir)).drop(
        "removed_lines", "cleaned"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["is_base"])
    return licenses.find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to entropy-coded token files and read back each document's position and checksum."""
    tokenized = tokenize(
        _read_documents(spark, data_dir),
        vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    output_dir = new_scratch_path(spark, "token-files").uri
    token_files.write_tokens(tokenized, output_dir)
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read back each page's record."""
    output_dir = new_scratch_path(spark, "archives").uri
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into sequences and return the position of each document piece."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` with the end-of-word BPE vocabulary and return packed pieces with their ids and checksums."""
    pieces = packing.pack(
        tokenize(docs, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the corpus labels, holding out one fold for evaluation."""
    return toxicity.train(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
