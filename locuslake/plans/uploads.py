"""Ingest user-uploaded GWAS files and report validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from locuslake import schemas
from locuslake.functions.genome import chromosome_number, strip_chr
from locuslake.functions.text import fingerprint
from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import apply_bloom_filter
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans import peaks
from locuslake.scratch import cached, materialize
from locuslake.sources.gwas_uploads import (
    LINE_REJECT_REASONS,
    parse_uploads,
    detect_upload_layouts,
)
from locuslake.sources.lines import read_lines
from locuslake.sources.table import Table
from locuslake.sources.warehouse import StarSchema


class UploadStore:
    """Stores uploaded GWAS files as one validated table at `path`, alongside the rejected files and lines.

    If a `variants` catalogue is given, it is used to resolve coordinates for files that only have rsIDs.
    """

    def __init__(
        self, spark: SparkSession, path: str, variants: DataFrame | None = None
    ) -> None:
        self._variants = variants
        schema = schemas.GWAS_UPLOAD if variants is None else schemas.LOCATED_UPLOAD
        self.results = Table(
            spark, f"{path}/results", schema, receipt_schema=schemas.LOADED_UPLOADS
        )
        self.rejected_files = Table(
            spark, f"{path}/rejected_files", schemas.REJECTED_UPLOADS
        )
        self.rejected_lines = Table(
            spark, f"{path}/rejected_lines", schemas.REJECTED_LINES
        )

    def ingest(self, lines: DataFrame) -> None:
        """Ingest new files. A changed file with a valid header replaces its previous version.

        Files missing a required column are recorded in `rejected_files`.
        """
        fingerprints = lines.groupBy("file_name").agg(
            fingerprint(xxhash64("line_no", "line")).alias("fingerprint")
        )
        receipts = self.results.receipts()
        layouts = detect_upload_layouts(
            lines, accept_rsids=self._variants is not None
        ).join(fingerprints, "file_name")
        layouts = materialize(
            layouts.join(receipts, schemas.LOADED_UPLOADS.names, "left_anti")
        )
        has_required_columns = size("missing_columns") == 0
        self.rejected_files.rewrite(layouts.filter(~has_required_columns))

        accepted_files = layouts.filter(has_required_columns).select(*receipts.columns)
        parsed = parse_uploads(lines, layouts)
        with cached(
            parsed
            if self._variants is None
            else resolve_line_coordinates(parsed, self._variants)
        ) as validated:
            self.rejected_lines.append_missing(
                validated.filter("reject_reason IS NOT NULL")
            )
            valid_rows = validated.filter("reject_reason IS NULL").select(
                *self.results.schema.names
            )
            if receipts.join(accepted_files, "file_name", "left_semi").isEmpty():
                self.results.append(valid_rows, accepted_files)
            else:
                unchanged_rows = balanced_join(
                    self.results.read(), accepted_files, "file_name", "left_anti"
                )
                unchanged_receipts = receipts.join(
                    accepted_files, "file_name", "left_anti"
                )
                self.results.rewrite(
                    unchanged_rows.unionByName(valid_rows),
                    unchanged_receipts.unionByName(accepted_files),
                )


def resolve_line_coordinates(parsed: DataFrame, variants: DataFrame) -> DataFrame:
    """Expand each valid rsID-only line to one row per catalogue site, rejecting unknown rsIDs. Adds `located_by`."""
    parsed = materialize(
        parsed.withColumn(
            "located_by", when(isnull("snp"), "position").otherwise("rsid")
        )
    )
    needs_lookup = isnotnull("snp") & isnull("reject_reason")
    rsid_lines = parsed.filter(needs_lookup).drop("chromosome", "build_37_pos")
    catalogue = apply_bloom_filter(variants, rsid_lines, ["snp"])
    sites = catalogue.select(
        "snp",
        strip_chr(col("chr")).alias("chromosome"),
        col("pos").alias("build_37_pos"),
    )
    resolved = balanced_join(
        rsid_lines, materialize_for_broadcast(sites.distinct()), "snp", "left"
    )
    reject_reason = when(isnull("build_37_pos"), "unknown_rsid")
    return parsed.filter(~needs_lookup).unionByName(
        resolved.withColumn("reject_reason", reject_reason)
    )


def profile_uploads(
    spark: SparkSession,
    upload_dir: str,
    variants: DataFrame,
    star: StarSchema,
    path: str,
) -> DataFrame:
    """Ingest a directory of GWAS files and return each file's peak per autosome, with the genes that have QTLs in it.

    The resolved results, rejected files and rejected lines are persisted in an `UploadStore` at `path`.
    """
    store = UploadStore(spark, path, variants)
    store.ingest(read_lines(spark, upload_dir))
    results = store.results.read().withColumn(
        "chromosome", chromosome_number(col("chromosome"))
    )
    autosome_peaks = peaks.find_chromosome_peaks(
        results.filter("chromosome BETWEEN 1 AND 22"), ["file_name", "located_by"]
    )
    return peaks.with_gene_counts(star.fact_qtl, star.dim_gene, autosome_peaks).select(
        "file_name",
        "chromosome",
        "gene_symbol",
        "located_by",
        "lead_pos",
        "lead_p",
        *peaks.PEAK_BOUNDS,
        "n_qtls",
    )


def get_valid_upload_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines of files with a valid header, without storing them."""
    return parse_uploads(
        lines, materialize_for_broadcast(detect_upload_layouts(lines))
    ).filter("reject_reason IS NULL")


def build_upload_report(lines: DataFrame) -> DataFrame:
    """Report each file's delimiter, missing columns and data line counts: total, valid and per reject reason."""
    layouts = materialize_for_broadcast(detect_upload_layouts(lines))
    reject_reason = col("reject_reason")
    reject_counts = [
        count_if(reject_reason == reason).alias(f"n_{reason}")
        for reason in LINE_REJECT_REASONS
    ]
    valid_count = count_if(reject_reason.isNull()).alias("n_valid")
    validation_counts = (
        parse_uploads(lines, layouts)
        .groupBy("file_name")
        .agg(valid_count, *reject_counts)
    )
    line_counts = lines.groupBy("file_name").agg(
        count_if(col("line_no") > 1).alias("n_lines")
    )
    headers = layouts.select("file_name", "delimiter", "missing_columns")
    return (
        headers.join(line_counts, "file_name")
        .join(validation_counts, "file_name", "left")
        .fillna(0)
    )


def normalize_uploads(results: DataFrame) -> DataFrame:
    """Convert ingested results to the output schema of `gwas.normalize`, treating each file as a study."""
    return results.select(
        col("file_name").alias("study"),
        chromosome_number(col("chromosome")).alias("chromosome"),
        "build_37_pos",
        "pvalue",
        lit(None).cast("int").alias("sample_size"),
        "extras",
    )


def read_gwas(
    spark: SparkSession, path: str, variants: DataFrame | None = None
) -> DataFrame:
    """Read and normalize the valid lines of a GWAS file. Raises `ValueError` if its header lacks a required column.

    If a `variants` catalogue is given, the file may have rsIDs instead of coordinates.
    """
    lines = read_lines(spark, path)
    layouts = materialize(
        detect_upload_layouts(lines, accept_rsids=variants is not None)
    )
    if invalid_file := layouts.filter(size("missing_columns") > 0).first():
        raise ValueError(
            f"{invalid_file.file_name} has no column {' or '.join(invalid_file.missing_columns)}"
        )
    parsed = parse_uploads(lines, layouts)
    validated = (
        parsed if variants is None else resolve_line_coordinates(parsed, variants)
    )
    return normalize_uploads(validated.filter("reject_reason IS NULL"))
