"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row label score predicted part parts piece length start offset ids rank n a b spans lot "
    "fingerprint component_id n_tokens lang_pred item_id sequence_id toxic id block _key _chunk"
).split()

_SYLLABLES = "ba do ki lu me no pa ri su te vo wa zé".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (7, generate_text(1, 40)),
    (3, None),
    (4, ""),
    (5, " \t\r\n "),
    (None, generate_text(2, 30)),
    (-9, "naïve 数据 😀   it's  <|endoftext|>\n\nend\x00"),
    (11, generate_text(3, 25)),
    (11, generate_text(3, 25)),
    (11, generate_text(4, 25)),
    (2**62, generate_text(5, 60_000)),
    (12, "a" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to check that operators handle column name collisions."""
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
