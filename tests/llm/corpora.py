"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goingconcern.session import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  two   spaces , and they'll stay.  ",
    "line\n\n\nbreaks \n indented\r\nwindows\n",
    "no break   em  space 　wide \x85 next \x1c \x1f",
    "<|endoftext|> in the middle<|endoftext|>, <|startoftext|> and <|endof text|>",
    "ΟΔΟΣ. İstanbul STRASSE ß é ́ ﬁ",
    "数字123与汉字，混合。 🙂👩‍👩‍👧 ½ 3.14,15",
    "nul\x00byte \x00 x!'s a.'ll b;:,!?",
    "z" * 5000,
)

# Fragments that tokenizer split patterns treat specially.
FRAGMENTS = (
    *"  \n\n\r\t\x1c\x85\u00a0\u2003aZé1,.!;'#_=\u0301\u0338Σ",
    "'s",
    "'ll",
    "the",
)
FRAGMENTS += ("<|endoftext|>",)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words of two to eight letters, including two-byte UTF-8 characters."""
    letters = "abcdeéñü"
    word_ids = random.Random(seed).choices(range(8, 8 + vocab_size), k=num_words)
    return " ".join(
        "".join(letters[int(digit)] for digit in f"{word_id:o}") for word_id in word_ids
    )


def generate_overlapping_documents(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents that mix random text with overlapping substrings of a few source texts."""
    rng = random.Random(seed)
    sources = [generate_text(seed + i, 120) for i in range(4)] + [
        "la " * 90,
        "ab cd\n" * 60,
    ]

    def generate_segment() -> str:
        if rng.random() < 0.4:
            return generate_text(rng.getrandbits(32), rng.randrange(30))
        start = rng.randrange(300)
        return rng.choice(sources)[start : start + rng.randrange(250)]

    ids = rng.sample(range(-50, 10 * count), count)
    return [
        (doc_id, rng.choice(" \n\t").join(generate_segment() for _ in range(4)))
        for doc_id in ids
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with up to three partitions and the given extra columns."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
