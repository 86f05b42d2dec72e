"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "Two  WORDS",
    "ÀÉ Ünï\u00a0çode 東京 🙂 İ\x00x\u2028y",
    " edges \n",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row rows key size number shard slot score label draw tokens n_tokens rate copies values value_0
    fingerprint component_id root goes node term position doc_no start seed digest spans payload sha1 first_id id
    vector norm topic column_0 held_out""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic word sequence that other seeds are unlikely to reproduce."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("kept").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        ),
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
