"""Exact deduplication using an extendible hash index persisted to shared storage.

Each text is keyed by a prefix of its SHA-256 digest. A directory maps the leading bits of a key to
a bucket. Buckets with too many keys are split, and the directory doubles as needed. Each bucket is
a key range processed by a single task, which chains texts with the same key and compares their
bytes, so a hash collision never merges different texts.

Only texts whose key occurs more than once are shuffled. All steps are DataFrame operations.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.errors import InputError, SettingsError
from cohortloom.functions.expressions import named, union_by_name
from cohortloom.llm.documents import select_document_texts, exclude_documents
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.operators.salting import build_salt_column, with_group_aggregates
from cohortloom.session import Materializer, new_scratch_folder, workspace
from cohortloom.sources.parquet import write_table

BUCKET_KEYS = 4096
KEY_BITS = 60

_BUCKET = ["depth", "prefix"]


@dataclass(frozen=True)
class HashIndex:
    """One immutable generation of an index, stored as a folder of three tables.

    ``directory`` has one row per slot with its bucket's ``depth`` and ``prefix``. ``entries`` has
    one row per distinct text, sorted by key within each file; ``link`` is its position in the key's
    collision chain. ``verdicts`` has the results for the documents added in this generation.

    A generation writes only the buckets that received new keys. For the rest, its directory points
    to an earlier folder, which must be retained as long as ``buckets`` references it.
    """

    spark: SparkSession
    folder: str

    @property
    def directory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/directory").drop("home")

    @property
    def buckets(self) -> DataFrame:
        """One (depth, prefix, home) row per bucket; ``home`` is the folder storing its entries."""
        slots = self.spark.read.parquet(f"{self.folder}/directory")
        return slots.drop("slot").distinct().fillna(self.folder, "home")

    @property
    def entries(self) -> DataFrame:
        return self.entries_of(self.buckets)

    def entries_of(self, buckets: DataFrame) -> DataFrame:
        """Read the entries of ``buckets``, skipping earlier generations that store none of them."""
        folders = {
            self.folder,
            *(row.home for row in buckets.select("home").distinct().collect()),
        }
        tables = (
            self.spark.read.parquet(f"{folder}/entries").withColumn(
                "home", F.lit(folder)
            )
            for folder in sorted(folders)
        )
        requested = with_join_hint(buckets)
        return (
            union_by_name(*tables)
            .join(requested, [*_BUCKET, "home"], "left_semi")
            .drop("home")
        )

    @property
    def verdicts(self) -> DataFrame:
        """Deduplication results as (doc_id, keep_id, group_size, kept, text_sha256).

        ``text_sha256`` is the digest of the normalised text.
        """
        return self.spark.read.parquet(f"{self.folder}/verdicts")


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Run ``index_documents`` in a shared scratch folder and return ``HashIndex.verdicts``."""
    return index_documents(
        documents, new_scratch_folder(documents.sparkSession, "hash-index")
    ).verdicts


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Remove exact duplicate documents, preserving all columns."""
    return exclude_documents(
        documents, find_exact_duplicates(documents).where("NOT kept")
    )


def index_documents(
    documents: DataFrame,
    folder: str,
    earlier: tuple[HashIndex, DataFrame] | None = None,
    bucket_keys: int = BUCKET_KEYS,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Build a hash index of ``documents`` and write it to the new ``folder``.

    Texts are compared after ASCII lowercasing, with null treated as empty. The highest id in each
    duplicate group is kept. Rows with a null id are dropped, duplicate ids keep the text that sorts
    first, and other columns are ignored. Empty input produces an empty index.

    For an incremental update, ``earlier`` is an existing index with the same ``key_bits`` and a
    DataFrame containing all the documents it kept. New ids must not overlap with existing ones. An
    existing document that shares a key with a new one also gets an updated result. Buckets with no
    new keys are neither shuffled nor rewritten.
    """
    if bucket_keys < 1 or not 1 <= key_bits <= KEY_BITS:
        raise SettingsError(
            f"bucket_keys must be positive, and key_bits from 1 to {KEY_BITS}"
        )
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    digests = texts.select(
        "doc_id", F.sha2(_normalise_text("text"), 256).alias("text_sha256")
    )
    doc_keys = digests.selectExpr(
        "doc_id",
        f"shiftright(bigint(conv(left(text_sha256, 15), 16, 10)), {KEY_BITS - key_bits}) AS key",
        "text_sha256",
        "1L AS weight",
        "true AS is_new",
    )
    with workspace(spark, "exact-dedup") as materialize:
        doc_keys = materialize(doc_keys)
        buckets = spark.sql("SELECT 0 AS depth, 0L AS prefix, string(NULL) AS home")
        if earlier:
            buckets, existing = _load_affected_buckets(
                earlier[0], doc_keys, key_bits, materialize
            )
            existing = existing.selectExpr(
                "keep_id", "key", "text_sha256", "group_size", "false"
            )
            doc_keys = doc_keys.union(existing)

        doc_keys = materialize(
            with_group_aggregates(doc_keys, ["key"], "doc_id", n_rows="count(*)")
        )
        directory = _Directory.grown(
            materialize(buckets), doc_keys, bucket_keys, key_bits, materialize
        )
        candidates = doc_keys.where("n_rows > 1")
        if earlier:
            matched = earlier[1].join(
                with_join_hint(candidates.select("doc_id")), "doc_id", "left_semi"
            )
            texts = texts.union(select_document_texts(matched))
        members = materialize(_deduplicate_within_slices(candidates, texts))
        if earlier and members.count() != candidates.count():
            raise InputError(
                "the earlier documents must be all that were kept, with other ids"
            )
        singletons = doc_keys.where("n_rows = 1").drop("n_rows")
        leaders = members.where("doc_id = leader").drop("leader")
        leaders = leaders.unionByName(singletons, allowMissingColumns=True)
        merged = materialize(_merge_slice_leaders(directory.route(leaders)))

        write_table(directory.slots, f"{folder}/directory")
        entries = merged.where("doc_id = keep_id").sortWithinPartitions("key", "link")
        columns = *_BUCKET, "key", "link", "keep_id", "group_size", "text_sha256"
        write_table(entries.select(*columns), f"{folder}/entries")
        write_table(_build_dedup_results(merged, members), f"{folder}/verdicts")
    return HashIndex(spark, folder)


def _load_affected_buckets(
    index: HashIndex, doc_keys: DataFrame, key_bits: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all buckets, and the entries of the buckets that ``doc_keys`` map to.

    Affected buckets get a null ``home``, since the new generation rewrites them.
    """
    buckets = materialize(index.buckets)
    affected = (
        _Directory.of(buckets, key_bits).route(doc_keys).select(*_BUCKET).distinct()
    )
    flagged = materialize(
        buckets.join(affected.withColumn("hit", F.lit(True)), _BUCKET, "left")
    )
    entries = materialize(index.entries_of(flagged.where("hit").drop("hit")))
    return flagged.selectExpr(*_BUCKET, "IF(hit, NULL, home) AS home"), entries


def _normalise_text(column: str) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate``, but is equivalent only for ASCII text.
    """
    is_ascii = F.octet_length(column) == F.length(column)
    lowercased = F.translate(column, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(column)).otherwise(lowercased)


@dataclass(frozen=True)
class _Directory:
    """Extendible hash directory. ``slots`` has one row per ``global_depth``-bit key prefix."""

    slots: DataFrame
    global_depth: int
    key_bits: int

    @classmethod
    def of(cls, buckets: DataFrame, key_bits: int) -> "_Directory":
        """Build the directory for ``buckets``.

        A bucket below the global depth is shared by all slots that start with its prefix.
        """
        global_depth = buckets.agg(F.max("depth")).first()[0]
        slots = _explode_prefixes(f"{global_depth} - depth").alias("slot")
        return cls(buckets.select(slots, *_BUCKET, "home"), global_depth, key_bits)

    @classmethod
    def grown(
        cls,
        buckets: DataFrame,
        doc_keys: DataFrame,
        bucket_keys: int,
        key_bits: int,
        materialize: Materializer,
    ) -> "_Directory":
        """Split buckets until none overflows, and return the resulting directory.

        A bucket at 2^n times its capacity is split n times in one pass. Rows that share a key count
        once, so duplicates never force a split.
        """
        while True:
            directory = cls.of(buckets, key_bits)
            routed = directory.route(doc_keys.select("key", "n_rows"))
            key_counts = routed.groupBy(*_BUCKET).agg(
                *named(n_keys="round(sum(1 / n_rows))")
            )
            splits = f"int(least(ceil(log2(n_keys / {bucket_keys})), {key_bits} - depth)) AS splits"
            overflowing = key_counts.where(f"n_keys > {bucket_keys}")
            overflowing = materialize(overflowing.selectExpr(*_BUCKET, splits))
            if overflowing.isEmpty():
                return directory
            split_plan = buckets.join(
                with_join_hint(overflowing), _BUCKET, "left"
            ).fillna(0)
            depth = F.expr("depth + splits AS depth")
            buckets = materialize(
                split_plan.select(
                    depth, _explode_prefixes("splits").alias("prefix"), "home"
                )
            )

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``depth`` and ``prefix`` of each key's bucket."""
        slot = F.shiftright("key", self.key_bits - self.global_depth)
        slots = with_join_hint(self.slots.drop("home"))
        return df.withColumn("slot", slot).join(slots, "slot").drop("slot")


def _explode_prefixes(n_bits: str) -> Column:
    """Explode ``prefix`` into one row for each possible extension by ``n_bits`` bits."""
    first = f"shiftleft(prefix, {n_bits})"
    last = f"shiftleft(prefix + 1, {n_bits}) - 1"
    return F.explode(F.expr(f"sequence({first}, {last})"))


def _deduplicate_within_slices(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Salt each key into slices and pick a representative ``leader`` per text and slice.

    Only leaders retain their text, and they carry the total weight of their duplicates. This limits
    skew: a bucket's task receives each text at most once per slice, even if its duplicates make up
    a third of the corpus.
    """
    df = texts.join(with_join_hint(candidates.drop("n_rows")), "doc_id")
    df = df.withColumns(
        {"text": _normalise_text("text"), "slice": build_salt_column(df, "doc_id")}
    )
    window = Window.partitionBy("key", "slice", "text")
    members = df.withColumns(
        {"leader": F.max("doc_id").over(window), "weight": F.sum("weight").over(window)}
    )
    return members.withColumn("text", F.expr("IF(doc_id = leader, text, NULL)")).drop(
        "slice"
    )


def _merge_slice_leaders(leaders: DataFrame) -> DataFrame:
    """Repartition by bucket, sort by key and text, and merge leaders with identical text."""
    key_window = Window.partitionBy(*_BUCKET, "key").orderBy("text")
    same_text_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    result_columns = {
        "link": F.dense_rank().over(key_window) - 1,
        "keep_id": F.max("doc_id").over(same_text_window),
        "group_size": F.sum("weight").over(same_text_window),
        "compared": F.col("text").isNotNull(),
    }
    return (
        leaders.repartition(*_BUCKET).withColumns(result_columns).drop("text", "weight")
    )


def _build_dedup_results(merged: DataFrame, members: DataFrame) -> DataFrame:
    leader_results = merged.where("compared").selectExpr(
        "doc_id AS leader", "keep_id", "group_size"
    )
    columns = (
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    )
    singletons = merged.where("is_new AND NOT compared")
    member_results = members.drop("text").join(leader_results, "leader")
    return singletons.selectExpr(*columns).union(member_results.selectExpr(*columns))
