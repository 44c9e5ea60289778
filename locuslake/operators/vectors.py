"""Convert long-format tables to fixed-length arrays for Spark MLlib."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    collect_list,
    concat,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def build_centred_vectors(
    cells_df: DataFrame, key: str, value_col: str, length: int
) -> DataFrame:
    """Return `n_cells` and a mean-centred `vector` for each key. Missing indices are filled with 0.

    Each key must have at most one cell per `index` from 0 to `length` - 1, which bounds the group size.
    """
    sorted_cells = sort_array(
        collect_list(_cell_struct(col("index").cast("int"), col(value_col)))
    )
    n_cells = size("cells")

    def to_centred_vector(total: Column) -> Column:
        centred = transform(
            "cells",
            lambda cell: _cell_struct(cell["index"], cell["value"] - total / n_cells),
        )
        missing_indices = array_except(sequence(lit(0), lit(length - 1)), "cells.index")
        return sort_array(
            concat(
                centred,
                transform(missing_indices, lambda index: _cell_struct(index, lit(0.0))),
            )
        )["value"]

    # Use the finish function: as a separate column, the total would be inlined and recomputed for every cell.
    vector = aggregate(
        "cells", lit(0.0), lambda acc, cell: acc + cell["value"], to_centred_vector
    )
    return (
        cells_df.groupBy(key)
        .agg(sorted_cells.alias("cells"))
        .select(key, n_cells.alias("n_cells"), vector.alias("vector"))
    )


def _cell_struct(index: Column, value: Column) -> Column:
    return struct(index.alias("index"), value.alias("value"))
