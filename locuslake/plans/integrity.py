"""Integrity checks for the star schema. Parquet does not enforce constraints, so a job counts the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from locuslake.operators.joins import balanced_join
from locuslake.sources.warehouse import StarSchema

FACT_KEYS = ["gene_id", "tissue_id", "source_id"]
REQUIRED_COLUMNS = {
    "dim_gene": [
        "gene_id",
        "ensembl_id",
        "gene_symbol",
        "chromosome",
        "start_pos",
        "end_pos",
    ],
    "dim_tissue": ["tissue_id"],
    "fact_qtl": [*FACT_KEYS, "chromosome", "build_37_pos"],
    "fact_expr": [*FACT_KEYS, "rpkm"],
}


class IntegrityError(ValueError):
    """Raised when the warehouse violates an integrity constraint."""


def count_violations(star: StarSchema, dim_data_source: DataFrame) -> DataFrame:
    """Count `violations` per `table_name` and `rule`, including zero counts. Each fact table is scanned once."""
    dimensions = {
        "gene": star.dim_gene,
        "tissue": star.dim_tissue,
        "source": dim_data_source,
    }
    counts_by_table = {
        "dim_gene": _count_dimension_violations(
            star.dim_gene, "dim_gene", "gene_id", ["ensembl_id", "gene_symbol"]
        ),
        "dim_tissue": _count_dimension_violations(
            star.dim_tissue, "dim_tissue", "tissue_id", ["smts", "smtsd"]
        ),
        "fact_qtl": _count_fact_violations(star.fact_qtl, "fact_qtl", dimensions),
        "fact_expr": _count_fact_violations(star.fact_expr, "fact_expr", dimensions),
    }
    unpivoted_counts = [
        counts.withColumn("table_name", lit(table_name)).unpivot(
            "table_name", None, "rule", "violations"
        )
        for table_name, counts in counts_by_table.items()
    ]
    return reduce(DataFrame.unionByName, unpivoted_counts).fillna({"violations": 0})


def require_integrity(
    star: StarSchema, dim_data_source: DataFrame, shared_ids: bool = False
) -> None:
    """Raise an `IntegrityError` listing every violated rule, if there are any.

    If `shared_ids` is set, symbols with the same accession may share a gene id.
    """
    if shared_ids:
        star = star._replace(
            dim_gene=star.dim_gene.dropDuplicates(["gene_id", "ensembl_id"])
        )
    violations = (
        count_violations(star, dim_data_source).filter("violations > 0").collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(f"{table}: {rule} ({count})" for table, rule, count in violations)
        )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Find gene and tissue foreign keys missing from their dimension. `n_rows` counts the fact rows lookups drop."""
    dimensions = {"gene_id": star.dim_gene, "tissue_id": star.dim_tissue}
    orphans = [
        fact.groupBy(key)
        .count()
        .join(dimension, key, "left_anti")
        .select(lit(table_name), lit(key), key, "count")
        .toDF("table_name", "column_name", "missing_id", "n_rows")
        for table_name, fact in (
            ("fact_qtl", star.fact_qtl),
            ("fact_expr", star.fact_expr),
        )
        for key, dimension in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, orphans)


def _has_null_required_column(table_name: str) -> Column:
    return reduce(or_, (col(name).isNull() for name in REQUIRED_COLUMNS[table_name]))


def _count_dimension_violations(
    dimension: DataFrame, table_name: str, primary_key: str, natural_key: Sequence[str]
) -> DataFrame:
    return dimension.agg(
        (F.count("*") - count_distinct(struct(primary_key))).alias("duplicate_key"),
        (F.count("*") - count_distinct(struct(*natural_key))).alias("duplicate_name"),
        count_if(_has_null_required_column(table_name)).alias("null_required"),
    )


def _count_fact_violations(
    fact: DataFrame, table_name: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    key_counts = fact.groupBy(*FACT_KEYS).agg(
        F.count("*").alias("n"),
        count_if(_has_null_required_column(table_name)).alias("lacking"),
    )
    for name, dimension in dimensions.items():
        dimension_keys = (
            dimension.select(f"{name}_id")
            .distinct()
            .withColumn(f"has_{name}", lit(True))
        )
        key_counts = balanced_join(
            key_counts, dimension_keys, f"{name}_id", "left", sized_like=fact
        )
    orphan_counts = [
        F.sum(when(col(f"has_{name}").isNull(), col("n"))).alias(f"orphan_{name}")
        for name in dimensions
    ]
    return key_counts.agg(*orphan_counts, F.sum("lacking").alias("null_required"))
