"""Label encoding for string columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from riskloom.encoders.base import Encoder
from riskloom.encoders.codebook import Codebook, entry_bytes, measure_columns
from riskloom.functions.columns import STRING, feature_columns
from riskloom.functions.sql import literal
from riskloom.operators.missing import MISSING_TEXT
from riskloom.operators.ordering import POSITION, with_position
from riskloom.operators.reshape import COLUMN_NAME, TEXT_VALUE, melt


@dataclass(eq=False)
class LabelEncoder(Encoder):
    """Encodes a column's k distinct values as 0 to k-1 in code point order. Values unseen during fitting get k.

    By default, all string features are encoded in place. Nulls are treated as the string `null_as`, or as unseen
    if `null_as` is None.
    """

    columns: Sequence[str] | None = None
    suffix: str = ""
    null_as: str | None = MISSING_TEXT

    def _fit(self, dataset: DataFrame) -> Codebook:
        columns = (
            feature_columns(dataset, STRING) if self.columns is None else self.columns
        )
        value_expr = coalesce(TEXT_VALUE, lit(self.null_as)).alias("value")
        distinct_df = (
            melt(dataset, texts=columns)
            .select(COLUMN_NAME, value_expr)
            .dropna()
            .distinct()
        )
        indexed_df, _ = with_position(distinct_df, COLUMN_NAME, "value")
        stats = measure_columns(
            indexed_df,
            columns,
            n_bytes=entry_bytes(),
            n_values=count("*"),
            start=F.min(POSITION),
        )
        offsets_sql = ", ".join(
            f"{literal(column)}, {offset}L" for column, offset in stats["start"].items()
        )
        code_expr = f"CAST({POSITION} - CAST(map({offsets_sql}) AS MAP<STRING, BIGINT>)[{COLUMN_NAME}] AS INT) AS code"
        return Codebook(
            entries=indexed_df.selectExpr(COLUMN_NAME, "value", code_expr),
            defaults=stats["n_values"],
            n_bytes=stats["n_bytes"],
            suffix=self.suffix,
            null_as=self.null_as,
        )
