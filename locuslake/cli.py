"""Command-line interface to build, load, validate and search a warehouse, or run a predefined query."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from locuslake import schemas
from locuslake.explorer import Explorer
from locuslake.functions.evidence import DEFAULT_THRESHOLD, LOAD_CUTOFF, STRONG_CUTOFF
from locuslake.plans.build import Release, build_warehouse, summarize_tissue_inventory
from locuslake.plans.data_sources import register_source
from locuslake.plans.expression_load import load_matrices, retry_unmatched_samples
from locuslake.plans.gene_dimension import add_listed_genes, merge_annotation
from locuslake.plans.integrity import require_integrity
from locuslake.plans.layout import cluster_expression, cluster_qtls, export_datasets
from locuslake.plans.maintenance import prune_pvalues, remove_repeats
from locuslake.plans.qtl_load import QtlDelivery, prefilter_files
from locuslake.plans.repairs import merge_aliases, retire_tissues
from locuslake.plans.tissue_dimension import sample_metadata
from locuslake.plans.uploads import profile_uploads, read_gwas
from locuslake.queries.catalogue import all_queries
from locuslake.session import build_session
from locuslake.sources.delimited import read_sample_attributes
from locuslake.sources.lines import read_lines
from locuslake.sources.matrices import ExpressionMatrices
from locuslake.sources.qtl_files import stream_qtl_files
from locuslake.sources.warehouse import Warehouse
from locuslake.streaming.ingest import start_qtl_ingest_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        spark = build_session(options.master)
        result = options.command(spark, options)
        if options.command in (
            _build,
            _load_qtls,
            _follow,
            _load_expression,
            _optimize,
            _retire_tissues,
        ):
            _refresh_sorted_facts(Warehouse(spark, options.warehouse))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=40)
    return 0


def _refresh_sorted_facts(warehouse: Warehouse) -> None:
    if warehouse.qtls_by_gene.is_wanted():
        warehouse.sort_by_gene()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a directory of Parquet tables."""
    return all_queries()[options.name](spark, options.data_dir)


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build or extend a warehouse from the raw inputs of a release."""
    release = Release(
        options.release,
        options.attributes,
        options.matrices,
        options.annotation,
        options.qtl_files,
    )
    return summarize_tissue_inventory(
        build_warehouse(spark, release, options.warehouse, options.backups).star()
    )


def _prefilter(spark: SparkSession, options: Namespace) -> None:
    """Copy the significant rows of raw association files to a new directory."""
    prefilter_files(spark, options.qtl_files, options.target, options.cutoff)


def _load_qtls(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load, resume or reload a directory of association files, and report each file's tissue."""
    warehouse = Warehouse.open(spark, options.warehouse)
    source_id = register_source(warehouse.dim_data_source, options.release)
    delivery = QtlDelivery(
        warehouse, options.qtl_files, source_id, dict(options.tissue)
    )
    if options.reload:
        delivery.reload()
    else:
        delivery.load(tissues_per_commit=options.tissues_per_commit)
    return warehouse.file_report.read()


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Stream association files into the warehouse as they arrive in a directory."""
    warehouse = Warehouse.open(spark, options.warehouse)
    source_id = register_source(warehouse.dim_data_source, options.release)
    stream = stream_qtl_files(spark, options.qtl_files)
    overrides = dict(options.tissue)
    start_qtl_ingest_stream(
        warehouse, stream, options.checkpoint, source_id, overrides, options.interval
    ).awaitTermination()


def _load_expression(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load or resume a directory of expression matrices, and report samples with no matching tissue."""
    warehouse = Warehouse.open(spark, options.warehouse)
    source_id = register_source(warehouse.dim_data_source, options.release)
    matrices = ExpressionMatrices(read_lines(spark, options.matrices))
    metadata = sample_metadata(read_sample_attributes(spark, options.attributes))
    load_matrices(warehouse, matrices, metadata, source_id, commits=options.commits)
    if options.tissue:
        retry_unmatched_samples(
            warehouse, matrices, metadata, dict(options.tissue), source_id=source_id
        )
    return warehouse.unplaced_samples.read()


def _load_genes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Insert new genes from CSV gene lists."""
    return add_listed_genes(
        Warehouse.open(spark, options.warehouse), read_lines(spark, options.gene_lists)
    )


def _annotate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a new annotation snapshot into the gene dimension, and report row counts by merge action."""
    snapshot = spark.read.schema(schemas.GENE_ANNOTATION).parquet(options.annotation)
    return (
        merge_annotation(Warehouse.open(spark, options.warehouse).dim_gene, snapshot)
        .groupBy("action")
        .count()
    )


def _optimize(spark: SparkSession, options: Namespace) -> None:
    """Optionally prune, deduplicate and compact the association fact table, then list obsolete directories."""
    warehouse = Warehouse.open(spark, options.warehouse)
    if options.prune_above is not None:
        prune_pvalues(warehouse.fact_qtl, options.prune_above)
    if options.remove_repeats:
        remove_repeats(warehouse.fact_qtl.read(), warehouse.fact_qtl)
    if options.compact:
        warehouse.fact_qtl.compact()
    for table in (
        *warehouse.tables().values(),
        warehouse.qtls_by_gene,
        warehouse.levels_by_gene,
    ):
        for folder in table.obsolete_folders():
            print(folder)


def _retire_tissues(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete tissues by id, reassigning their rows to a successor or quarantining them."""
    warehouse = Warehouse.open(spark, options.warehouse)
    retire_tissues(warehouse, dict(options.tissues))
    return warehouse.dim_tissue.read()


def _merge_aliases(spark: SparkSession, options: Namespace) -> None:
    """Copy a warehouse to a new directory, merging all symbols of an accession under one gene id."""
    merge_aliases(Warehouse.open(spark, options.warehouse), options.target)


def _sort_by_gene(spark: SparkSession, options: Namespace) -> None:
    """Materialize sorted copies of both fact tables for gene searches. Later write commands refresh them."""
    Warehouse.open(spark, options.warehouse).sort_by_gene()


def _show_load_audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the load audit record of each loaded association file."""
    return (
        Warehouse.open(spark, options.warehouse)
        .fact_qtl.receipts()
        .drop("modified_at", "fingerprint")
    )


def _cluster(spark: SparkSession, options: Namespace) -> None:
    """Write copies of both fact tables, clustered for individual lookups."""
    star = Warehouse.open(spark, options.warehouse).star()
    cluster_qtls(star.fact_qtl, f"{options.target}/fact_qtl")
    cluster_expression(star.fact_expr, f"{options.target}/fact_expr")


def _check(spark: SparkSession, options: Namespace) -> None:
    """Fail if a warehouse violates any integrity constraint."""
    warehouse = Warehouse.open(spark, options.warehouse)
    require_integrity(
        warehouse.star(), warehouse.dim_data_source.read(), options.shared_ids
    )


def _backup(spark: SparkSession, options: Namespace) -> None:
    """Copy a warehouse, or a backup of one, to a new directory."""
    Warehouse.open(spark, options.warehouse).copy_to(options.target)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the strong associations as one CSV dataset per tissue."""
    star = Warehouse.open(spark, options.warehouse).star()
    export_datasets(
        star.fact_qtl, star.dim_gene, star.dim_tissue, options.target, options.cutoff
    )


def _search_gene(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a page of a gene's associations, or the box plot statistics of its expression."""
    explorer = Explorer.of(Warehouse.open(spark, options.warehouse))
    if options.expression:
        return explorer.expression_boxes(options.symbol)
    return explorer.gene_page(options.symbol, options.page)


def _search_variant(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a variant's associations, or the genes with an association nearby."""
    explorer = Explorer(Warehouse.open(spark, options.warehouse).star())
    search = explorer.genes_near if options.nearby else explorer.variant
    return search(options.rsid, _read_catalogue(spark, options))


def _search_region(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a region's gene-to-variant links, overlay the strong ones on a GWAS file, or profile that file's peak."""
    explorer = Explorer(Warehouse.open(spark, options.warehouse).star())
    region = options.chromosome, options.start, options.end
    if options.gwas:
        gwas = read_gwas(
            spark,
            options.gwas,
            _read_catalogue(spark, options) if options.catalogue else None,
        )
        if options.peak:
            return explorer.peak_profile(gwas, *region)
        return explorer.overlay(gwas, *region, options.threshold)
    if options.peak:
        raise ValueError("--peak needs --gwas")
    return explorer.links(*region)


def _show_peak_genes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a directory of GWAS files, and show the genes under each file's peak on every chromosome."""
    star = Warehouse.open(spark, options.warehouse).star()
    return profile_uploads(
        spark, options.gwas_files, _read_catalogue(spark, options), star, options.store
    )


def _read_catalogue(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.VARIANT_POSITIONS).parquet(options.catalogue)


def _parse_id_and_successor(text: str) -> tuple[int, int | None]:
    retired_id, _, successor_id = text.partition("=")
    return int(retired_id), int(successor_id) if successor_id else None


def _parse_name_and_id(text: str) -> tuple[str, int]:
    name, _, tissue_id = text.rpartition("=")
    return name, int(tissue_id)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="locuslake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="without --output, how many rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    override_kwargs = {
        "type": _parse_name_and_id,
        "action": "append",
        "default": [],
        "metavar": "NAME=ID",
    }

    def add_command(name: str, command: Command, *positional: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")

    build = add_command(
        "build",
        _build,
        "warehouse",
        "release",
        "attributes",
        "matrices",
        "annotation",
        "qtl_files",
    )
    build.add_argument(
        "--backups", help="where to keep the copy made before associations are added"
    )

    add_command("prefilter", _prefilter, "qtl_files", "target").add_argument(
        "--cutoff", type=float, default=LOAD_CUTOFF
    )

    load_qtls = add_command(
        "load-qtls", _load_qtls, "warehouse", "release", "qtl_files"
    )
    load_qtls.add_argument(
        "--tissue",
        help="the tissue of a file that its name does not settle",
        **override_kwargs,
    )
    load_qtls.add_argument("--tissues-per-commit", type=int)
    load_qtls.add_argument(
        "--reload",
        action="store_true",
        help="replace the stored batches of these tissues",
    )

    follow = add_command(
        "follow", _follow, "warehouse", "release", "qtl_files", "checkpoint"
    )
    follow.add_argument(
        "--tissue",
        help="the tissue of a file that its name does not settle",
        **override_kwargs,
    )
    follow.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    load_expression = add_command(
        "load-expression",
        _load_expression,
        "warehouse",
        "release",
        "attributes",
        "matrices",
    )
    load_expression.add_argument(
        "--tissue",
        help="retry the samples of this detailed tissue name",
        **override_kwargs,
    )
    load_expression.add_argument("--commits", type=int, default=1)

    add_command("load-genes", _load_genes, "warehouse", "gene_lists")
    add_command("annotate", _annotate, "warehouse", "annotation")
    add_command("cluster", _cluster, "warehouse", "target")
    add_command("sort-by-gene", _sort_by_gene, "warehouse")
    add_command("merge-aliases", _merge_aliases, "warehouse", "target")
    add_command("receipts", _show_load_audit, "warehouse")
    add_command("check", _check, "warehouse").add_argument(
        "--shared-ids", action="store_true", help="after merge-aliases"
    )
    add_command("backup", _backup, "warehouse", "target")
    add_command("export", _export, "warehouse", "target").add_argument(
        "--cutoff", type=float, default=STRONG_CUTOFF
    )

    retire = add_command("retire-tissues", _retire_tissues, "warehouse")
    retire.add_argument(
        "tissues", type=_parse_id_and_successor, nargs="+", metavar="ID[=SUCCESSOR]"
    )

    tidy = add_command("tidy", _optimize, "warehouse")
    tidy.add_argument("--prune-above", type=float, metavar="P")
    tidy.add_argument("--remove-repeats", action="store_true")
    tidy.add_argument("--compact", action="store_true")

    gene = add_command("gene", _search_gene, "warehouse", "symbol")
    gene.add_argument("--page", type=int, default=1)
    gene.add_argument("--expression", action="store_true")

    add_command(
        "variant", _search_variant, "warehouse", "catalogue", "rsid"
    ).add_argument("--nearby", action="store_true")

    region = add_command("region", _search_region, "warehouse")
    for coordinate in ("chromosome", "start", "end"):
        region.add_argument(coordinate, type=int)
    region.add_argument(
        "--gwas", help="a delimited file with the columns CHR, POS and P"
    )
    region.add_argument(
        "--catalogue",
        help="variant positions, so that the file may have SNP for CHR and POS",
    )
    region.add_argument(
        "--peak",
        action="store_true",
        help="count each gene's associations under the file's peak",
    )
    region.add_argument("--threshold", type=int, default=DEFAULT_THRESHOLD)

    add_command(
        "peaks", _show_peak_genes, "warehouse", "catalogue", "gwas_files", "store"
    )
    return parser
