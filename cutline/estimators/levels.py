"""Join-based label encoding for categorical columns of any cardinality."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cutline.execution import collect_if_small, create_small_df
from cutline.operators.numbering import add_row_index

MAX_BROADCAST_LEVELS = 100_000


class Levels(NamedTuple):
    """Lookup table mapping each distinct non-null `level` to its zero-based `position` in code point order."""

    category: str
    table: DataFrame
    count: int

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's level index as `output_col`. Null and unseen values are encoded as null."""
        lookup_df = self.table.select(
            col("level").alias(self.category), col("position").alias(output_col)
        )
        return df.join(
            broadcast(lookup_df) if self.count <= MAX_BROADCAST_LEVELS else lookup_df,
            self.category,
            "left",
        )


def index_levels(df: DataFrame, category: str) -> Levels:
    """Index a column's levels, sorting on the driver at low cardinality and by range partition otherwise."""
    levels_df = df.select(col(category).alias("level")).dropna().distinct()
    if (collected := collect_if_small(levels_df, MAX_BROADCAST_LEVELS)) is None:
        return Levels(category, *add_row_index(levels_df, ["level"], "position"))
    schema = f"position bigint, level {levels_df.dtypes[0][1]}"
    return Levels(
        category,
        create_small_df(
            df.sparkSession, enumerate(sorted(row[0] for row in collected)), schema
        ),
        len(collected),
    )
