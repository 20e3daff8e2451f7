"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "1234 !!",
    "a a a a",
    "line\nline\n\n \n \nline\r\nline",
    "nul\x00byte and no\u00a0break\u2003spaces\x1c\x85",
    "İstanbul STRAßE ΣΊΣΥΦΟΣ e\u0301 \u0301x 日本語 👩\u200d🔬",
    "<|endoftext|> it's   they'RE  \n\n 12345",
]


def generate_prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def create_docs_df(spark, texts):
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def collect_sorted(df, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(data_dir: Path, table_name: str, **columns) -> str:
    pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)
