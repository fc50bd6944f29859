"""Keep a fact table's free-text column in sync with the dimension that replaces it.

``labels`` always has two columns: the foreign key and the label, named as in the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tableshift.operators.frames import update_where
from tableshift.operators.joins import join_dimension


def lookup_with_fallback(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up the dimension label, falling back to the stored text for null or unmatched keys."""
    key_col, text_col = labels.columns
    joined = join_dimension(facts, labels.toDF(key_col, "_label"), key_col, spread=None)
    return joined.withColumn(text_col, coalesce("_label", text_col)).drop("_label")


def restore_label(
    facts: DataFrame, labels: DataFrame, *, prunable: bool = False
) -> DataFrame:
    """Restore a dropped text column from the dimension; it is null for null or unmatched keys."""
    return join_dimension(facts, labels, labels.columns[0], prunable=prunable)


def sync_label(writes: DataFrame, labels: DataFrame, *, spread: str) -> DataFrame:
    """Overwrite the text with the label where the key is non-null. Unmatched keys get null."""
    key_col, text_col = labels.columns
    joined = join_dimension(
        writes, labels.toDF(key_col, "_label"), key_col, spread=spread
    )
    return update_where(
        joined, col(key_col).isNotNull(), {text_col: col("_label")}
    ).drop("_label")
