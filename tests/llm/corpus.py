"""Small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank import llm

SAMPLE_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
SYLLABLES = "ba ke mi no ru sa te vo lu pra gli ston ver dan".split()


def words(num_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, syllables=SYLLABLES):
    return " ".join(words(num_words, seed, syllables))


def replace_words(text, positions, prefix="swap"):
    tokens = text.split(" ")
    for pos in positions:
        tokens[pos] = f"{prefix}{pos}"
    return " ".join(tokens)


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(list(rows), schema)


def read_sample_table(name="documents"):
    return pq.read_table(f"{SAMPLE_DIR}/{name}.parquet")


def read_sample_texts(name="documents"):
    table = read_sample_table(name)
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def run_sql(name, **tables: pa.Table):
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return conn.sql(
            (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
