"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including extra columns. Handling of nulls, duplicate
rows and empty tables follows the operator that each stage calls.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm import line_dedup, mixing, queries, simhash, toxicity
from tripmill.llm.frames import settled
from tripmill.llm.tables import load
from tripmill.operators.sizing import repartition_if_small
from tripmill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop the documents it predicts are toxic."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(
        repartition_if_small(docs), model, queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left empty."""
    return line_dedup.remove_repeated_lines(docs, max_edits=2)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the first document of each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    return mixing.apply_mix(
        docs, queries.build_mix_plan(mixing.compute_document_sizes(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 4096-token sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@settled
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    """Run all stages over the data folder on the command line, and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    with build_session("corpus_pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
