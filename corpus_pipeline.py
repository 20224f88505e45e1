"""Build a tokenized training mix from raw documents in five stages.

Each stage takes a session, the output of the previous stage and the dataset directory. All but
the last preserve the input columns. Empty input produces empty output, and extra columns pass
through unchanged regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from quayhouse.llm import bpe, minhash, mixing, pii, toxicity
from quayhouse.llm.corpus import read_documents
from quayhouse.llm.pii_examples import generate_synthetic_examples
from quayhouse.session import build_session
from quayhouse.sources.datasets import read_datasets
from quayhouse.storage import materialize

SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data and drop documents that score 0.7 or higher.

    Null and empty texts score the same as text with no predictive terms. Duplicates score equally.
    """
    model = toxicity.train_toxicity(
        *read_datasets(spark, sf_dir, "documents", "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with at least 80% five-word shingle similarity.

    Documents with no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return minhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted documents.

    No rows are dropped. Null texts and texts without PII are unchanged.
    """
    tagger = pii.train_tagger(generate_synthetic_examples(docs))
    return pii.redact_personal_data(docs, tagger, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; copies keep their id.

    Null is treated as a separate source, and a document with no words is kept exactly once.
    """
    return mixing.resample_corpus(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens`` in every row; null text has no tokens."""
    encoded = bpe.encode(docs, bpe.load_tokenizer(spark))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def main() -> None:
    """Run the pipeline in a dedicated Spark session and write the tokenized mix."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with build_session("corpus pipeline", metastore=False) as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
