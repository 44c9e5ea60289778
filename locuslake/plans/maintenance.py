"""Fact table maintenance: migration to integer keys, pruning and deduplication.

Existing data stays readable until the new data is fully written, so every job can be safely interrupted and rerun.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from locuslake import schemas
from locuslake.functions.evidence import LOAD_CUTOFF
from locuslake.functions.genome import CHROMOSOME_BUCKETS, chromosome_bucket
from locuslake.operators.joins import balanced_join
from locuslake.plans.facts import filter_significant
from locuslake.scratch import materialize
from locuslake.sources.table import Table

SLICE_KEY = schemas.MIGRATED_SLICES.names
REQUIRED_LEGACY_COLUMNS = ["tissue", "build_37_pos", "source_name"]
REJECTED_LEGACY_SCHEMA = schemas.extend_schema(
    schemas.LEGACY_QTL, reject_reason=schemas.TEXT
)
COUNTED_QTL_SCHEMA = schemas.extend_schema(schemas.FACT_QTL, copies=schemas.LONG)


def rekey_legacy(legacy: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Join significant, complete legacy rows to every gene with their accession, adding `gene_id` and `chromosome`."""
    valid_rows = filter_significant(legacy).dropna(subset=REQUIRED_LEGACY_COLUMNS)
    genes = dim_gene.select("ensembl_id", "gene_id", "chromosome").distinct()
    return balanced_join(valid_rows, genes, "ensembl_id").select(
        *schemas.COMPACT_QTL.names
    )


def find_incomplete_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Return significant legacy rows with a null required column. `reject_reason` names the first such column."""
    reason = coalesce(
        *(
            when(col(name).isNull(), f"missing_{name}")
            for name in REQUIRED_LEGACY_COLUMNS
        )
    )
    return (
        filter_significant(legacy)
        .withColumn("reject_reason", reason)
        .filter(reason.isNotNull())
    )


class Migration:
    """Migrates the string-keyed legacy fact table to a compact one at `path`, in (tissue, chromosome bucket) slices."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rejected = Table(spark, f"{path}/quarantine", REJECTED_LEGACY_SCHEMA)
        self.fact = Table(
            spark,
            f"{path}/fact_qtl",
            schemas.COMPACT_QTL,
            batch_keys=("tissue",),
            sort_keys=("gene_id", "build_37_pos"),
            receipt_schema=schemas.MIGRATED_SLICES,
        )

    def run(
        self,
        legacy: DataFrame,
        dim_gene: DataFrame,
        tissues: Collection[int] | None = None,
        buckets: Collection[int] = range(CHROMOSOME_BUCKETS),
    ) -> None:
        """Migrate the selected slices (all by default) in a single commit, skipping those already committed."""
        self.rejected.append_missing(find_incomplete_legacy_rows(legacy))

        selected_rows = (
            legacy
            if tissues is None
            else legacy.filter(col("tissue").isin(list(tissues)))
        )
        bucket = explode(lit(sorted(set(buckets))).cast("array<int>"))
        slices = (
            selected_rows.select("tissue")
            .dropna()
            .distinct()
            .withColumn("bucket", bucket)
        )
        pending_slices = materialize(
            slices.join(self.fact.receipts(), SLICE_KEY, "left_anti")
        )
        if not pending_slices.isEmpty():
            rekeyed = rekey_legacy(selected_rows, dim_gene).withColumn(
                "bucket", chromosome_bucket(col("chromosome"))
            )
            self.fact.append(
                balanced_join(rekeyed, pending_slices, SLICE_KEY, "left_semi"),
                receipt=pending_slices,
            )


def prune_pvalues(fact: Table, cutoff: float = LOAD_CUTOFF) -> None:
    """Delete rows with a p-value above the cutoff. Unlike the load filter, this keeps nulls and values equal to it."""
    fact.rewrite(fact.read().filter((col("pvalue") <= cutoff) | col("pvalue").isNull()))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def remove_repeats(fact_qtl: DataFrame, target: Table) -> None:
    """Overwrite `target` with deduplicated associations. It may be the source table or one with a `copies` column.

    Do not use this on the expression fact table, where identical rows can represent different samples.
    """
    target.rewrite(deduplicate_with_counts(fact_qtl.select(*schemas.FACT_QTL.names)))
