"""Predefined queries that each apply one operator to a full dataset and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from quayhouse.llm import bpe, language, mixing, pii, sharding, toxicity, warc
from quayhouse.llm.corpus import read_documents
from quayhouse.llm.embedding_dedup import find_near_duplicate_vectors
from quayhouse.llm.minhash import find_near_duplicates
from quayhouse.llm.pii_examples import generate_synthetic_examples
from quayhouse.llm.pii_patterns import PATTERN_KINDS
from quayhouse.llm.search import top_inner_products
from quayhouse.llm.vectors import quantize
from quayhouse.llm.verification import JaccardVerifier
from quayhouse.sources.datasets import LOAD_TIME, read_dataset, read_datasets
from quayhouse.storage import scratch_folder

SHARDS = range(64)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to Zstandard WARC archives, then read them back and build a page index."""
    pages_df = read_dataset(spark, data_dir, "pages")
    archive_dir = warc.write_archives(
        pages_df, scratch_folder(spark, "crawl"), LOAD_TIME
    )
    return warc.build_page_index(
        warc.read_archives(spark, archive_dir, with_payload=False)
    ).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        read_documents(spark, data_dir), JaccardVerifier(percent=85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE; return its token count and id and text digests."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, bpe.load_tokenizer(spark)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs, labels_df = read_datasets(spark, data_dir, "documents", "labels")
    is_held_out = _fold(3) == 1
    model = toxicity.train_toxicity(docs, labels_df.filter(~is_held_out))
    scored_df = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sampling plan for a corpus of the same size, cycling source weights 5, 2, 1."""
    mixed_df = mixing.mix_sources(read_dataset(spark, data_dir, "documents"), (5, 2, 1))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of 0.98 or more."""
    return find_near_duplicate_vectors(
        read_dataset(spark, data_dir, "embeddings"), threshold=0.98
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and return each document's shard and slot."""
    docs = read_dataset(spark, data_dir, "documents")
    shard_dir = sharding.write_shards(
        docs, "doc_id", SHARDS, scratch_folder(spark, "corpus")
    )
    schema = docs.select("doc_id").schema.add("slot", "integer").add("shard", "integer")
    return spark.read.schema(schema).parquet(shard_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its pattern spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    tagger = pii.train_tagger(
        generate_synthetic_examples(read_dataset(spark, data_dir, "documents"))
    )
    return pii.find_personal_data(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train dictionaries with a quarter of the data held out and predict each document's language.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = _fold(4) == 2
    predictions_df = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantized to 1/64."""
    embeddings_df = read_dataset(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_inner_products(
        quantized_df.filter(col("vec_id") % 20 == 0), quantized_df, k=20
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
