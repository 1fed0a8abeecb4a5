"""Synthetic texts and DataFrames for tests. The words are meaningless."""

import os
import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kerbside.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row document node root bucket line line_no words lines tokens seed at score label ids
    length piece offset rank signature digest kept removed payload original blocks labels""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n",
    "one",
    "ÀB cd ef \U0001f697\U0001f697 é İ ß \x00   ΣΑΣ",
    "it's  two  spaces\r\n\r\n and <|endoftext|> 12,345 　 x ",
]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def prose(
    rng: random.Random, word_count: int, vocabulary: Sequence[str] | None = None
) -> str:
    words = (
        rng.choices(vocabulary, k=word_count)
        if vocabulary
        else generate_random_words(rng, word_count)
    )
    return " ".join(words) + "."


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for idx, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        words[idx] = word
    return " ".join(words)


def table(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    data = create_local_dataframe(spark, data, schema).repartition(3)
    return data.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_jaccard_similar(left: set, right: set) -> bool:
    return not left.isdisjoint(right) and 100 * len(left & right) >= 80 * len(
        left | right
    )


def components(keys: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each key to the smallest key in its connected component by checking all pairs."""
    roots = {key: key for key in keys}
    for a, b in combinations(roots, 2):
        if roots[a] != roots[b] and has_edge(a, b):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                key: new_root if root == old_root else root
                for key, root in roots.items()
            }
    return roots


def tokenize_texts(
    tokenizer_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
