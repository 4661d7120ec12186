"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from tripmill.llm import (
    embedding_dedup,
    extraction,
    line_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
    substrings,
    toxicity,
)
from tripmill.llm.tables import load
from tripmill.llm.tokens import get_tokenizer_path
from tripmill.operators.sizing import repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extraction.extract_main_text(load(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled words (`taken`)."""
    sizes = mixing.compute_document_sizes(load(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.add_copy_counts(sizes, build_mix_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group and whether it is kept."""
    return embedding_dedup.embedding_groups(
        load(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word spans, returning word counts and a hash of each remaining text."""
    deduplicated = substrings.remove_repeats(
        load(spark, data_dir, "documents"), window_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group at Hamming distance <= 4."""
    documents = load(spark, data_dir, "documents")
    groups = simhash.simhash_groups(documents, shingle_words=4, max_distance=4)
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    documents = repartition_if_small(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.add_toxicity_scores(
        documents, train_toxicity_model(spark, data_dir)
    ).select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, returning documents with counts."""
    documents = load(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines_with_stats(documents, max_edits=2).drop(
        "row"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the classifier on the labelled documents in `data_dir`, excluding a 25% holdout set."""
    labels = load(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.train(load(spark, data_dir, "documents"), labels)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Allocate the total word count by `SOURCE_WEIGHTS`, with at most three passes per source."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, share=1.0, max_passes=3)


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's `ids` and their CRC32."""
    pieces = packing.pack_documents(
        documents, get_tokenizer_path(VOCABULARY_FILE), capacity=4096, end_id=2
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _is_holdout() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


QUERIES = (
    page_texts,
    source_mix,
    embedding_duplicates,
    repeated_passages,
    nearest_neighbours,
    packed_pieces,
    simhash_duplicates,
    toxicity_scores,
    repeated_lines,
)
