"""Queries that run each operator on a full table, given a SparkSession and a folder of tables.

Each query returns one row per document, piece or neighbour, with digests in place of texts and
token ids. Output files are written to a new directory under the session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.exact_dedup import find_exact_duplicates
from cohortloom.llm.hamming_search import find_nearest_codes, sign_code
from cohortloom.llm.html_text import extract_main_text
from cohortloom.llm.language import fit_language_model, predict_language
from cohortloom.llm.minhash import SimilarityConfig
from cohortloom.llm.mixing import calibrate, topic_by_rules
from cohortloom.llm.near_dedup import find_near_duplicates
from cohortloom.llm.packing import split_documents, place_pieces
from cohortloom.llm.substring_dedup import remove_repeats
from cohortloom.llm.token_store import write_token_store
from cohortloom.llm.tokens import broadcast_encoder
from cohortloom.llm.warc import read_archives, resolve_revisits, write_archives
from cohortloom.session import new_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    return extract_main_text(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    pieces = split_documents(
        read_table(spark, folder, "documents"), broadcast_encoder(spark, end_id=2)
    )
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 20.

    Neighbours are ranked by the Hamming distance between sign codes. Embeddings whose dimension
    differs from the most common one have no code and are excluded.
    """
    vectors = read_table(spark, folder, "embeddings").where("size(embedding) > 0")
    dimensions = (
        vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0
    )
    codes = vectors.select(
        F.col("vec_id").alias("id"), sign_code("embedding", dimensions).alias("code")
    )
    return find_nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language using a model trained with 20% of documents held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = predict_language(spark, fit_language_model(documents.where(~held_out)))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC files and return the records read back from them."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and summarize the remaining text."""
    deduped = remove_repeats(read_table(spark, folder, "documents"), separator=" ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by case-insensitive exact deduplication."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to a token store and read each one back through the store's index."""
    documents = read_table(spark, folder, "documents")
    encoder = broadcast_encoder(spark, end_id=0)
    store = write_token_store(documents, new_scratch_folder(spark, "tokens"), encoder)
    fetched = store.fetch(store.keys(spark))
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=2))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance sources and languages, returning each document's probability and selection flag."""
    return calibrate(
        read_table(spark, folder, "documents").withColumn("topic", topic_by_rules())
    )
