"""Test the corpus pipeline end to end, checking each stage against the previous stage's output."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortloom.llm.mixing import calibrate, topic_by_rules
from cohortloom.sources.parquet import write_table
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    deduplicate_by_id,
    lowercase_ascii,
    brute_force_near_duplicates,
)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, given_folder, tmp_path
):
    source_table = pq.read_table(f"{given_folder}/documents.parquet")
    longest_doc = max(source_table.to_pylist(), key=lambda row: len(row["text"]))
    words = longest_doc["text"].split()
    # Synthetic rows: junk, an unseen script, duplicates, a very long text and null metadata.
    edge_case_rows = [
        {"doc_id": -1, "text": None},
        {"doc_id": -2, "text": "1234 ---", "lang": "en"},
        {"doc_id": -3, "text": "река поднялась за ночь " * 30},
        longest_doc | {"doc_id": -4, "lang": None, "source": None},
        longest_doc | {"doc_id": -5, "text": " ".join(words[3:])},
        longest_doc
        | {"doc_id": -6, "text": " ".join(Random(0).choices(words, k=200_000))},
        longest_doc | {"doc_id": None},
        longest_doc,
    ]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
    )
    for name in [*CONFLICTING_COLUMNS, "topic", "lang_pred"]:
        table = table.append_column(name, pa.repeat("?", len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        assert docs.columns == table.column_names
        assert docs.where("lang IS NULL").isEmpty()
        outputs[name] = deduplicate_by_id(docs.select("doc_id", "text").collect())

    assert {-1, -2, -3}.isdisjoint(outputs["language_id"]) and {-4, -5, -6} < set(
        outputs["language_id"]
    )
    assert len(outputs["language_id"]) >= 0.995 * len(source_table)
    max_id_by_text = {
        lowercase_ascii(text): doc_id for doc_id, text in outputs["language_id"].items()
    }
    assert set(outputs["exact_dedup"]) == set(max_id_by_text.values())
    components = brute_force_near_duplicates(outputs["exact_dedup"], 5)
    assert list(outputs["near_dedup"]) == [
        doc_id for doc_id, *_, is_kept in components if is_kept
    ]
    assert (
        set(outputs["mixing"])
        < set(outputs["near_dedup"])
        < set(outputs["exact_dedup"])
    )
    deduplicated_df = spark.read.parquet(f"{tmp_path}/near_dedup")
    calibrated = calibrate(
        deduplicated_df.withColumn("topic", topic_by_rules())
    ).toPandas()
    assert set(outputs["mixing"]) == set(calibrated.doc_id[calibrated.selected])
    assert calibrated.n_tokens @ calibrated.probability == pytest.approx(
        0.6 * calibrated.n_tokens.sum(), rel=1e-3
    )
    assert docs.count() == len(outputs["mixing"])

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == set(outputs["mixing"])
    assert_same_table(corpus_pipeline.run(spark, str(tmp_path)), packed_df)
