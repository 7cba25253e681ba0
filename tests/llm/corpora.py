"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import os
import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortloom.llm.tokens import DEFAULT_TOKENIZER

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """key count row slice cell rank place leader bucket tile score weight length offset
              digest component_id kept n_tokens probability starts found doc _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "One two",
    " one  two\r\n",
    "É é İ ß 😀 a\u00a0b\u2003 c\x1c d",
    "é é İ ß 😀 a\u00a0b\u2003 c\x1c d",
    "<|endoftext|> it's  \n\n 12345 \0",
    "x" * 5000,
    "ha " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_words(rng: Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Build (doc_id, text) edge cases: a long text, extreme/null/reused IDs and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(Random(0), 120_000)),
        *extra_texts,
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    rows += [(2**63 - 1, "one"), (-(2**63), None)]
    return rows + [(None, "one"), rows[5], (rows[3][0], "zzz")]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, str]:
    """Keep the minimum text per non-null ID, as keyed operators do, and sort by ID."""
    valid_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted(dict(reversed(valid_rows)).items()))


def frame(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumns(
        {name: F.lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_input_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return as_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    texts, eos_id: int, name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if (
                100 * overlap >= 80 * (len(left) + len(right) - overlap)
                and right_id not in components[left_id]
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in sorted(shingle_sets)
    ]
