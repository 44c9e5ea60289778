"""Key migrations for a stored warehouse that cascade to its fact tables. Each is safe to interrupt and rerun."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    input_file_name,
    lit,
    sequence,
    sort_array,
)

from locuslake.functions.text import lookup_in_mapping
from locuslake.operators.joins import balanced_join
from locuslake.plans.facts import prefilter_by_genes
from locuslake.plans.gene_dimension import assign_shared_gene_ids
from locuslake.plans.qtl_load import UNKNOWN_GENE
from locuslake.plans.tissue_dimension import drop_tissues
from locuslake.scratch import materialize
from locuslake.session import run_concurrently
from locuslake.sources.table import Table
from locuslake.sources.warehouse import Warehouse

RETIRED_TISSUE = "retired_tissue"


def retire_tissues(warehouse: Warehouse, successors: Mapping[int, int | None]) -> None:
    """Delete tissues by id, reassigning their fact rows to a successor or quarantining them if it is None.

    The ids need not exist in the dimension. Only the retired tissues' batches are read. Rows are quarantined first,
    then each fact table swaps the old rows for the reassigned ones in one commit, and the dimension is updated last.
    """
    if chained_ids := successors.keys() & successors.values():
        raise ValueError(
            f"Tissue {min(chained_ids)} cannot both retire and succeed another"
        )
    run_concurrently(
        warehouse.spark,
        [partial(_retire_batches, *tables, successors) for tables in warehouse.facts()],
    )
    tissues = warehouse.dim_tissue.read()
    if not tissues.filter(col("tissue_id").isin(list(successors))).isEmpty():
        warehouse.dim_tissue.rewrite(drop_tissues(tissues, successors))


def audit_tissue_rows(warehouse: Warehouse, extra_tissues: DataFrame) -> DataFrame:
    """Count fact and quarantined rows per tissue id in the warehouse or `extra_tissues`, and flag `in_dimension`."""
    tables = {
        "listings": warehouse.dim_tissue.read(),
        "qtl_rows": warehouse.fact_qtl.read(),
        "expr_rows": warehouse.fact_expr.read(),
        "qtl_set_aside": warehouse.set_aside_qtls.read(),
        "expr_set_aside": warehouse.set_aside_levels.read(),
    }
    rows = extra_tissues.select("tissue_id", lit("").alias("table"))
    for name, table in tables.items():
        rows = rows.unionByName(table.select("tissue_id", lit(name).alias("table")))
    counts = rows.groupBy("tissue_id").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
    return counts.withColumn("listings", col("listings") > 0).withColumnRenamed(
        "listings", "in_dimension"
    )


def merge_aliases(warehouse: Warehouse, path: str) -> Warehouse:
    """Build a warehouse at `path` in which all symbols of an accession share one gene id. The source is unchanged.

    Rows stored once per symbol are deduplicated, and rows of unknown genes are quarantined. The gene dimension is
    written last, so the new warehouse cannot be queried until it is complete. Rerunning a completed merge is a no-op.
    """
    if path.rstrip("/") == warehouse.path.rstrip("/"):
        raise ValueError("The merged warehouse needs a folder of its own")
    merged = Warehouse(warehouse.spark, path)
    if merged.dim_gene.has_load(label := f"aliases{warehouse.dim_gene.version()}"):
        return merged
    if merged.dim_gene.loads():
        raise FileExistsError(f"{path} already holds another warehouse")

    genes = warehouse.dim_gene.read()
    shared_ids = assign_shared_gene_ids(genes).withColumnRenamed("gene_id", "shared_id")
    genes = materialize(balanced_join(genes, shared_ids, "ensembl_id"))
    id_mapping = materialize(
        genes.select("gene_id", "shared_id", "n_aliases").distinct()
    )
    writes = [
        partial(_rekey, old, *new, id_mapping)
        for (old, _), new in zip(warehouse.facts(), merged.facts())
    ]
    for name in ("dim_tissue", "dim_data_source"):
        writes.append(
            partial(merged.tables()[name].rewrite, warehouse.tables()[name].read())
        )
    run_concurrently(warehouse.spark, writes)
    merged.dim_gene.rewrite(genes.withColumn("gene_id", col("shared_id")), label=label)
    return merged


def audit_accession_rows(warehouse: Warehouse, previous_qtls: DataFrame) -> DataFrame:
    """Return each gene id's accession, symbols, and row counts in `previous_qtls` and the current fact tables."""
    symbols = sort_array(collect_set("gene_symbol")).alias("symbols")
    qtl_aggs = count("*").alias("qtl_rows"), F.min("pvalue").alias("min_pvalue")
    return (
        warehouse.dim_gene.read()
        .groupBy("gene_id", "ensembl_id")
        .agg(symbols)
        .join(
            previous_qtls.groupBy("gene_id").agg(count("*").alias("qtl_rows_kept")),
            "gene_id",
            "left",
        )
        .join(
            warehouse.fact_qtl.read().groupBy("gene_id").agg(*qtl_aggs),
            "gene_id",
            "left",
        )
        .join(
            warehouse.fact_expr.read()
            .groupBy("gene_id")
            .agg(count("*").alias("expr_rows")),
            "gene_id",
            "left",
        )
        .fillna(0, ["qtl_rows_kept", "qtl_rows", "expr_rows"])
    )


def _retire_batches(
    fact: Table, set_aside: Table, successors: Mapping[int, int | None]
) -> None:
    partitions = {f"tissue_id={tissue_id}" for tissue_id in successors}
    batches = [batch for batch in fact.batches() if partitions & set(batch.split("/"))]
    if not batches:
        return
    tissue_col = col("tissue_id")
    id_mapping = {
        old_id: new_id for old_id, new_id in successors.items() if new_id is not None
    }

    def reassign_rows(df: DataFrame) -> DataFrame:
        return df.filter(tissue_col.isin(list(id_mapping))).withColumn(
            "tissue_id", lookup_in_mapping(tissue_col, id_mapping)
        )

    set_aside.append_missing(
        _with_quarantine_metadata(fact, RETIRED_TISSUE).filter(
            tissue_col.isin(list(successors.keys() - id_mapping))
        )
    )
    receipt = (
        reassign_rows(fact.receipts())
        if "tissue_id" in fact.receipt_schema.names
        else None
    )
    fact.append(reassign_rows(fact.read()), receipt, retire=batches)


def _rekey(old: Table, new: Table, set_aside: Table, ids: DataFrame) -> None:
    """Copy `old` to `new` with shared gene ids, deduplicating across aliases and quarantining unknown genes.

    For rows identical except for the gene id, an accession keeps the maximum count found under any of its old ids.
    """
    fact = old.read()
    value_cols = [name for name in old.schema.names if name != "gene_id"]
    set_aside.rewrite(
        balanced_join(
            _with_quarantine_metadata(old, UNKNOWN_GENE), ids, "gene_id", "left_anti"
        )
    )

    unaliased_ids = ids.filter("n_aliases = 1")
    aliased_ids = ids.filter("n_aliases > 1")
    aliased_rows = balanced_join(
        prefilter_by_genes(fact, aliased_ids), aliased_ids, "gene_id"
    )
    counts_per_id = aliased_rows.groupBy("shared_id", "gene_id", *value_cols).count()
    max_counts = counts_per_id.groupBy("shared_id", *value_cols).agg(
        F.max("count").alias("copies")
    )
    deduplicated = max_counts.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select("shared_id", *value_cols)
    rows = (
        balanced_join(fact, unaliased_ids, "gene_id")
        .select(*deduplicated.columns)
        .unionByName(deduplicated)
    )
    new.rewrite(rows.withColumnRenamed("shared_id", "gene_id"), old.receipts())


def _with_quarantine_metadata(fact: Table, reason: str) -> DataFrame:
    """Read `fact` and add `reject_reason` and `origin`, which distinguishes identical rows from different loads."""
    return fact.read().withColumns(
        {"reject_reason": lit(reason), "origin": input_file_name()}
    )
