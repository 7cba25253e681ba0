"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return rows of the documents table. Intermediate results are materialized as Parquet, so
losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.documents import exclude_documents
from cohortloom.llm.exact_dedup import drop_exact_duplicates
from cohortloom.llm.language import drop_rejected, fit_language_model
from cohortloom.llm.mixing import calibrate, topic_by_rules
from cohortloom.llm.near_dedup import drop_near_duplicates
from cohortloom.llm.packing import split_documents, place_pieces
from cohortloom.llm.queries import read_table
from cohortloom.llm.tokens import broadcast_encoder
from cohortloom.session import new_scratch_folder, workspace
from cohortloom.sources.parquet import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus, drop rejected documents and fill missing languages.

    Documents with no letters are dropped. If there are no language labels to train on, all
    documents are dropped.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ID."""
    return drop_exact_duplicates(docs)


def keep_one_per_near_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster, linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the standard mixture, balancing sources and languages while preserving topics."""
    selection = calibrate(docs.withColumn("topic", topic_by_rules()))
    return exclude_documents(docs, selection.where("NOT selected"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs, their checksum and its sequence position.

    Documents end with token ID 2 and sequences have 1,024 tokens. Use ``assemble_sequences`` to
    concatenate the chunks into sequences.
    """
    chunks = split_documents(docs, broadcast_encoder(spark, end_id=2))
    return place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_near_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write the result to the shared folder."""
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "pipeline") as materialize:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir), new_scratch_folder(spark, last_name)
        )
