"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import sample_rows, add_conflicting_columns
from tests.support import get_data_dir, collect_rows, table, write_parquet
from tripmill.llm.tables import load
from tripmill.operators.sizing import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = get_data_dir("sf0.1")
    # Synthetic rows: a copy that differs only in case, a duplicate row, and nulls in every column.
    text = " ".join(f"w{n}x" for n in range(200))
    edge_case_rows = [
        (9001, text),
        (9002, text.upper()),
        (9003, "solo"),
        (9003, "solo"),
    ]
    edge_case_rows += [(9004, None), (None, "")]
    sample_df = load(spark, data_dir, "documents").filter("doc_id < 1000")
    docs = add_conflicting_columns(
        sample_df.union(table(spark, DOCUMENT_SCHEMA, edge_case_rows))
    )
    input_dtypes = docs.dtypes
    id_counts_by_stage = [
        Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
    ]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
        assert id_counts_by_stage[-1].keys() < id_counts_by_stage[-2].keys()
    _, after_toxicity, after_line_dedup, after_simhash_dedup, after_mixing = (
        id_counts_by_stage
    )

    labels = sample_rows("labels", "doc_id", "toxic", scale="sf0.1")
    confusion_matrix = Counter(
        (toxic, doc_id in after_toxicity) for doc_id, toxic in labels if doc_id < 1000
    )
    assert (
        confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )
    assert {9001, 9002} <= after_line_dedup.keys()
    assert [after_simhash_dedup[doc_id] for doc_id in (9001, 9002, 9003)] == [1, 0, 1]
    assert max(after_mixing.values()) in (2, 3)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    first_pieces_df = pieces_df.filter(col("start") == 0).select("doc_id")
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(first_pieces_df)) == after_mixing
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    write_parquet(tmp_path / "labels.parquet", "doc_id long, toxic int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
