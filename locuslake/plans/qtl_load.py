"""Load a folder of per-tissue association files into the QTL fact table.

Every line is stored, filtered by p-value, or quarantined with a reason. Each file's audit record counts these outcomes.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from locuslake import schemas
from locuslake.functions.evidence import LOAD_CUTOFF, nan_to_null
from locuslake.functions.identifiers import (
    QTL_FILE_MARKER,
    strip_version,
    variant_id_error,
    variant_parts,
    variant_tokens,
)
from locuslake.functions.text import fingerprint
from locuslake.operators.joins import balanced_join
from locuslake.plans.data_sources import FIRST_SOURCE_ID
from locuslake.plans.facts import filter_significant
from locuslake.plans.gene_dimension import assign_shared_gene_ids
from locuslake.plans.tissue_matching import match_files
from locuslake.scratch import cached, materialize
from locuslake.sources.folders import get_size_and_mtime, get_directory_size
from locuslake.sources.literals import create_single_column_df
from locuslake.sources.qtl_files import (
    to_qtl_lines,
    list_qtl_files,
    read_qtl_lines,
    write_qtl_files,
)
from locuslake.sources.warehouse import Warehouse

STATISTICS = ["beta", "tstat", "pvalue"]
FILTERED = "filtered"
UNKNOWN_GENE = "unknown_gene"
BYTES_PER_COMMIT = 256 * 1024**3

_FILE_KEY = ["source_id", "file_name"]


def prefilter_files(
    spark: SparkSession, folder: str, output_folder: str, cutoff: float = LOAD_CUTOFF
) -> None:
    """Copy the significant rows of every '.txt' file in a folder to a file of the same name in a new folder.

    Malformed lines are written as a Parquet table to `_unreadable/lines` under `output_folder`.
    """
    paths = [
        path
        for name, path in list_qtl_files(spark, folder).items()
        if name.endswith(".txt")
    ]
    is_malformed = isnotnull("line_fault")
    with cached(
        read_qtl_lines(spark, paths).filter((col("pvalue") < cutoff) | is_malformed)
    ) as lines:
        write_qtl_files(lines.filter(~is_malformed), output_folder)
        lines.filter(is_malformed).select(
            "file_name", "line_fault", "line"
        ).write.parquet(f"{output_folder}/_unreadable/lines")


def replace_nan_with_null(raw: DataFrame) -> DataFrame:
    """Replace NaN with null in the statistic columns."""
    return raw.withColumns({name: nan_to_null(col(name)) for name in STATISTICS})


def parse_qtls(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse raw rows for staging: strip the gene version, and extract the variant fields or set a `reject_reason`."""
    tokens = col("tokens")
    parts = variant_parts(tokens)
    is_valid = col("reject_reason").isNull()
    return (
        raw.withColumn("tokens", variant_tokens(col("snp_id")))
        .withColumn("reject_reason", variant_id_error(tokens))
        .select(
            "file_name",
            "snp_id",
            strip_version(col("ensembl_id")).alias("ensembl_id"),
            when(is_valid, parts.chromosome.cast("int")).alias("chromosome"),
            when(is_valid, parts.position.cast("long")).alias("build_37_pos"),
            when(is_valid, parts.a1).alias("a1"),
            when(is_valid, parts.a2).alias("a2"),
            *STATISTICS,
            "reject_reason",
            *passthrough_columns,
        )
    )


def stage_qtls(
    raw: DataFrame, file_report: DataFrame, cutoff: float = LOAD_CUTOFF
) -> DataFrame:
    """Parse every line and add its file's tissue and source, along with any `reject_reason`.

    Lines that fail the cutoff have their fields set to null and are retained only for counting. Remaining lines from
    a file with no matched tissue are rejected with that file's status.
    """
    passes_cutoff = col("pvalue") < cutoff
    masked_columns = {
        name: when(passes_cutoff, col(name)) for name in schemas.QTL_FILE.names
    }
    line_error = coalesce("line_fault", when(passes_cutoff, None).otherwise(FILTERED))
    lines = to_qtl_lines(raw).withColumns(
        masked_columns | {"line_fault": line_error, "line_hash": _line_hash()}
    )
    parsed = parse_qtls(lines, "line_fault", "line", "line_hash", "modified_at")

    files = file_report.select("file_name", "status", "tissue_id", "source_id")
    file_error = when(col("tissue_id").isNull(), concat("status", lit("_file")))
    # An inner join would make the optimizer filter on each row's file name first, evaluating it several times.
    enriched = balanced_join(parsed, files, "file_name", "left").fillna(
        {"status": "unreported"}
    )
    reject_reason = coalesce("line_fault", file_error, "reject_reason")
    return enriched.withColumn("reject_reason", reject_reason).drop(
        "status", "line_fault"
    )


def resolve_genes(staged: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Join staged rows to each `gene_id` for their accession. Symbols that share an ID are deduplicated."""
    return balanced_join(
        staged, dim_gene.select("ensembl_id", "gene_id").distinct(), "ensembl_id"
    )


def get_rejected_rows(staged: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Return the staged rows to quarantine: malformed rows and rows with unknown genes."""
    return staged.filter(col("reject_reason") != FILTERED).unionByName(
        _get_unknown_gene_rows(staged, dim_gene)
    )


def fact_rows(staged: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Return the valid staged rows for the fact table, keyed by `gene_id`."""
    return resolve_genes(staged.filter("reject_reason IS NULL"), dim_gene)


def build_file_audit_records(
    files: DataFrame, staged: DataFrame, dim_gene: DataFrame, stream: str | None = None
) -> DataFrame:
    """Build an audit record per file with a matched tissue: the version read, the `stream` and line counts by outcome."""
    reject_reason = col("reject_reason")
    is_input_line = ~reject_reason.eqNullSafe(UNKNOWN_GENE)
    # Lines with an unknown gene appear twice; the second copy is only used to count them.
    lines = staged.unionByName(_get_unknown_gene_rows(staged, dim_gene))
    counts = lines.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"),
        fingerprint(when(is_input_line, col("line_hash"))).alias("fingerprint"),
        count_if(is_input_line).alias("n_lines"),
        count_if(reject_reason == FILTERED).alias("n_filtered"),
        count_if(is_input_line & (reject_reason != FILTERED)).alias("n_rejected"),
        count_if(~is_input_line).alias("n_unknown_gene"),
        (count_if(reject_reason.isNull()) - count_if(~is_input_line)).alias("n_stored"),
    )
    audit_records = files.filter("tissue_id IS NOT NULL").join(
        counts, "file_name", "left"
    )
    return audit_records.fillna(0, [*schemas.LINE_COUNTS, "fingerprint"]).withColumn(
        "stream", lit(stream)
    )


def resolve_shared_genes(
    raw: DataFrame, dim_gene: DataFrame, cutoff: float = LOAD_CUTOFF
) -> DataFrame:
    """Key the significant raw rows by one `shared_gene_id` per accession to avoid join fan-out from aliases."""
    significant_qtls = filter_significant(raw, cutoff).withColumn(
        "ensembl_id", strip_version(col("ensembl_id"))
    )
    return balanced_join(
        significant_qtls, assign_shared_gene_ids(dim_gene), "ensembl_id"
    ).select(
        col("gene_id").alias("shared_gene_id"),
        "n_aliases",
        "file_name",
        "snp_id",
        "pvalue",
    )


def reconcile(
    raw: DataFrame, dim_gene: DataFrame, cutoff: float = LOAD_CUTOFF
) -> DataFrame:
    """Compute a load's expected row counts per file: filtered, rejected, unknown gene, kept and stored as facts."""
    passes_cutoff = coalesce(col("pvalue") < cutoff, lit(False))
    is_valid = passes_cutoff & variant_id_error(variant_tokens(col("snp_id"))).isNull()
    gene_counts = raw.groupBy(
        "file_name", strip_version(col("ensembl_id")).alias("ensembl_id")
    ).agg(
        count("*").alias("rows"),
        count_if(passes_cutoff).alias("passing"),
        count_if(is_valid).alias("valid"),
    )
    alias_counts = dim_gene.groupBy("ensembl_id").agg(count("*").alias("aliases"))
    n_rows = col("rows")
    n_passing = col("passing")
    n_valid = col("valid")
    n_kept = when(col("aliases") > 0, n_valid).otherwise(0)
    return (
        gene_counts.join(alias_counts, "ensembl_id", "left")
        .fillna({"aliases": 0})
        .groupBy("file_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows - n_passing).alias("n_filtered"),
            F.sum(n_passing - n_valid).alias("n_rejected"),
            F.sum(n_valid - n_kept).alias("n_unknown_gene"),
            F.sum(n_kept).alias("n_kept"),
            F.sum(n_valid * col("aliases")).alias("n_fact_rows"),
        )
    )


class QtlDelivery:
    """Loader for a folder of association files. Matches files to tissues and writes the warehouse's file report.

    The report also flags files that Spark ignores because of their name ('hidden') and files whose content differs
    from when they were loaded ('changed'). Changed files are only ingested by `reload`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        source_id: int = FIRST_SOURCE_ID,
        overrides: Mapping[str, int] | None = None,
        cutoff: float = LOAD_CUTOFF,
        header: bool = True,
    ) -> None:
        self._warehouse = warehouse
        self._folder = folder
        self._cutoff = cutoff
        self._header = header
        self._paths = list_qtl_files(warehouse.spark, folder)
        hidden_files = [
            name
            for name in list_qtl_files(warehouse.spark, folder, hidden=True)
            if name.endswith(QTL_FILE_MARKER)
        ]
        listing = create_single_column_df(
            warehouse.spark, "file_name", schemas.TEXT, [*self._paths, *hidden_files]
        )

        name = col("file_name")
        status = when(name.isin(hidden_files), "hidden").when(
            name.isin(self._changed_files(source_id)), "changed"
        )
        report_columns = {
            "status": status.otherwise(col("status")),
            "tissue_id": when(~name.isin(hidden_files), col("tissue_id")),
            "source_id": lit(source_id),
        }
        report = match_files(listing, warehouse.dim_tissue.read(), overrides)
        warehouse.file_report.rewrite(report.withColumns(report_columns))
        self._loadable = warehouse.file_report.read().filter("tissue_id IS NOT NULL")

    def pending(self) -> dict[int, list[str]]:
        """Return the names of files with a matched tissue but no audit record, grouped by tissue ID."""
        return _collect_file_names_by_tissue(
            self._loadable.join(
                self._warehouse.fact_qtl.receipts(), _FILE_KEY, "left_anti"
            )
        )

    def load(
        self,
        tissue_ids: Collection[int] | None = None,
        tissues_per_commit: int | None = None,
        bytes_per_commit: int = BYTES_PER_COMMIT,
    ) -> list[int]:
        """Append the pending files for `tissue_ids` (all tissues by default) and return the loaded tissue IDs.

        Each commit writes whole tissues with their audit records. Commits are batched by `tissues_per_commit` if set,
        otherwise by `bytes_per_commit`. Call this again to resume an interrupted load.
        """
        pending = self.pending()
        if tissue_ids is not None:
            pending = {
                tissue_id: file_names
                for tissue_id, file_names in pending.items()
                if tissue_id in tissue_ids
            }
        batches_by_count = tissues_per_commit and batched(
            sorted(pending), tissues_per_commit
        )
        for tissue_batch in batches_by_count or self._commits(
            pending, bytes_per_commit
        ):
            self._store(
                [name for tissue_id in tissue_batch for name in pending[tissue_id]],
                self._warehouse.fact_qtl.append,
            )
        return sorted(pending)

    def reload(self) -> None:
        """Overwrite every batch for which the files contain rows, whether or not they were loaded before.

        Any other files that contributed to those batches are no longer considered loaded.
        """
        fact_table = self._warehouse.fact_qtl

        def overwrite_batches(rows: DataFrame, audit_records: DataFrame) -> None:
            # Batches with no new rows are left unchanged, so their audit records must be preserved too.
            audit_records = materialize(audit_records)
            fact_table.replace_batches(
                rows,
                audit_records.join(
                    audit_records.filter("n_stored > 0"), "tissue_id", "left_semi"
                ),
            )

        self._store(
            [
                name
                for file_names in _collect_file_names_by_tissue(self._loadable).values()
                for name in file_names
            ],
            overwrite_batches,
        )

    def _commits(
        self, pending: Mapping[int, list[str]], target_bytes: int
    ) -> Iterator[list[int]]:
        spark = self._warehouse.spark
        tissue_batch = []
        batch_bytes = 0
        fits_single_commit = get_directory_size(spark, self._folder) < target_bytes
        for tissue_id in sorted(pending):
            tissue_batch.append(tissue_id)
            batch_bytes += (
                0
                if fits_single_commit
                else sum(
                    get_size_and_mtime(spark, self._paths[name])[0]
                    for name in pending[tissue_id]
                )
            )
            if batch_bytes >= target_bytes:
                yield tissue_batch
                tissue_batch, batch_bytes = [], 0
        if tissue_batch:
            yield tissue_batch

    def _changed_files(self, source_id: int) -> list[str]:
        """Return loaded files whose content has changed. Only files with a different modification time are read."""
        spark = self._warehouse.spark
        fact_table = self._warehouse.fact_qtl
        if not fact_table.loads():
            return []
        audit_records = fact_table.receipts().filter(
            (col("source_id") == source_id) & col("file_name").isin(list(self._paths))
        )
        loaded_files = (
            audit_records.groupBy("file_name")
            .agg(F.max("modified_at"), F.sum("fingerprint"))
            .collect()
        )
        old_fingerprints = {
            name: old_fingerprint
            for name, mtime, old_fingerprint in loaded_files
            if mtime != get_size_and_mtime(spark, self._paths[name])[1]
        }
        new_fingerprints = dict(
            self._lines(old_fingerprints)
            .groupBy("file_name")
            .agg(fingerprint(_line_hash()))
            .collect()
        )
        return [
            name
            for name, old_fingerprint in old_fingerprints.items()
            if old_fingerprint not in (None, new_fingerprints.get(name, 0))
        ]

    def _lines(self, file_names: Collection[str]) -> DataFrame:
        return read_qtl_lines(
            self._warehouse.spark,
            [self._paths[name] for name in file_names],
            self._header,
        )

    def _store(
        self, file_names: list[str], write_fn: Callable[[DataFrame, DataFrame], None]
    ) -> None:
        files = self._loadable.filter(col("file_name").isin(file_names))
        dim_gene = self._warehouse.dim_gene.read()
        with cached(stage_qtls(self._lines(file_names), files, self._cutoff)) as staged:
            self._warehouse.rejected_qtls.append_missing(
                get_rejected_rows(staged, dim_gene)
            )
            write_fn(
                fact_rows(staged, dim_gene),
                build_file_audit_records(files, staged, dim_gene),
            )


def _line_hash() -> Column:
    return xxhash64(*schemas.QTL_FILE.names, "line")


def _get_unknown_gene_rows(staged: DataFrame, dim_gene: DataFrame) -> DataFrame:
    valid_rows = staged.filter("reject_reason IS NULL")
    unmatched_rows = balanced_join(
        valid_rows, dim_gene.select("ensembl_id"), "ensembl_id", "left_anti"
    )
    return unmatched_rows.withColumn("reject_reason", lit(UNKNOWN_GENE))


def _collect_file_names_by_tissue(files: DataFrame) -> dict[int, list[str]]:
    """Collect file names by tissue ID. The result is a subset of the folder listing already held on the driver."""
    names_by_tissue: dict[int, list[str]] = {}
    for tissue_id, name in files.select("tissue_id", "file_name").collect():
        names_by_tissue.setdefault(tissue_id, []).append(name)
    return names_by_tissue
