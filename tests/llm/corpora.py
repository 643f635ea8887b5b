"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cutline.execution import create_small_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "class count data digest features host ids kept key length node offset owner parent path personal_data position "
    "probability row rule salt secrets size start term url_key verdict weight words"
).split()
# A duplicate row, two different texts with the same ID, and a row with a null ID.
INVALID_ID_ROWS = [
    (900, "same again"),
    (900, "same again"),
    (901, "a draft"),
    (901, "the last word"),
    (None, "stray"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its text. For duplicate IDs, keep the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus vo an el ír ob zu pe ßa ni dor".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()
