"""Interactive, single-request search API for applications and notebooks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from locuslake.functions.evidence import DEFAULT_THRESHOLD
from locuslake.operators.pushdown import prefilter_by_keys, prefilter_by_ranges
from locuslake.operators.quantiles import box_statistics
from locuslake.operators.ranking import paginate
from locuslake.plans import gene_search, gene_tracks, network, peaks, variant_search
from locuslake.plans.gwas import build_gene_track
from locuslake.plans.requests import BOUNDS
from locuslake.sources.literals import create_single_row_df
from locuslake.sources.warehouse import StarSchema, Warehouse

_SEARCH_STUDY_NAME = "search"


class Explorer:
    """Runs the batch jobs for a single request, scanning only the relevant part of a fact table.

    The request is pushed down to Parquet as a literal predicate, so most of a sorted table is skipped. `qtls_by_gene`
    is an optional copy of the association fact table, sorted by gene. User input is never parsed as SQL.
    """

    def __init__(self, star: StarSchema, qtls_by_gene: DataFrame | None = None) -> None:
        self._star = star
        self._spark = star.fact_qtl.sparkSession
        self._qtls_by_gene = star.fact_qtl if qtls_by_gene is None else qtls_by_gene

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Explorer":
        """Create an explorer over a warehouse's current snapshot, using its gene-sorted copies where up to date."""
        by_gene = warehouse.star_by_gene()
        return cls(
            by_gene._replace(fact_qtl=warehouse.fact_qtl.read()), by_gene.fact_qtl
        )

    def tissues(self) -> DataFrame:
        """Return the tissue dimension."""
        return self._star.dim_tissue

    def gene(self, symbol: str) -> DataFrame:
        """Return the variants associated with a gene, labeling its four most significant tissues."""
        return gene_search.browse_genes(*self._of_gene(self._qtls_by_gene, symbol))

    def gene_page(
        self, symbol: str, page: int = 1, size: int = gene_search.PAGE_SIZE
    ) -> DataFrame:
        """Return one page of a gene's associations, ordered by ascending p-value."""
        sort_columns = [
            "pvalue",
            "chromosome",
            "build_37_pos",
            "smtsd",
            "smts",
            "gene_symbol",
            "a1",
            "a2",
        ]
        return paginate(self.gene(symbol), sort_columns, size, skip=(page - 1) * size)

    def locus_points(self, symbol: str) -> DataFrame:
        """Return a gene's associations with the locus plot columns added."""
        return gene_search.with_locus_plot_columns(self.gene(symbol))

    def locus_genes(self, symbol: str, annotation: DataFrame) -> DataFrame:
        """Return the protein-coding genes for the locus plot's gene track."""
        spans = gene_search.compute_locus_spans(
            *self._of_gene(self._qtls_by_gene, symbol)
        )
        return gene_tracks.find_coding_genes_in_spans(spans, annotation)

    def expression(self, symbol: str) -> DataFrame:
        """Return a gene's expression in every sample."""
        return gene_search.get_gene_expression(
            *self._of_gene(self._star.fact_expr, symbol)
        )

    def expression_boxes(self, symbol: str, by: str = "smtsd") -> DataFrame:
        """Compute expression box plot statistics by detailed tissue (`smtsd`, plus `smts`) or broad tissue (`smts`)."""
        return box_statistics(
            self.expression(symbol), list(dict.fromkeys([by, "smts"])), col("rpkm")
        )

    def gene_overview(self, symbol: str) -> DataFrame:
        """Summarize a gene's associations and expression per tissue."""
        qtls, genes, dim_tissue = self._of_gene(self._qtls_by_gene, symbol)
        expression = prefilter_by_keys(self._star.fact_expr, genes, "gene_id")
        return gene_search.build_tissue_overview(qtls, expression, genes, dim_tissue)

    def variant(self, rsid: str, catalogue: DataFrame) -> DataFrame:
        """Return the genes associated with a variant, labeling its four most significant tissues."""
        return variant_search.browse_sites(
            *self._near(rsid, catalogue, 0), self._star.dim_tissue
        )

    def genes_near(
        self,
        rsid: str,
        catalogue: DataFrame,
        radius: int = variant_search.NEARBY_RADIUS,
    ) -> DataFrame:
        """Return the genes with an association within `radius` bases of a variant."""
        return variant_search.find_genes_near_sites(
            *self._near(rsid, catalogue, radius), radius
        )

    def position(self, chromosome: int, position: int) -> DataFrame:
        """Return the genes associated with a position, ranked by their lowest p-value."""
        fact, dim_gene, _ = self._in_region(chromosome, position, position)
        return variant_search.rank_genes_by_position(fact, dim_gene)

    def links(self, chromosome: int, start: int, end: int) -> DataFrame:
        """Return all gene-to-variant links whose variant lies in a region."""
        links = network.get_region_links(*self._in_region(chromosome, start, end))
        return links.select(
            "gene_symbol", "gene_midpoint", "chromosome", "build_37_pos", "pvalue"
        )

    def overlay(
        self,
        gwas: DataFrame,
        chromosome: int,
        start: int,
        end: int,
        threshold: int = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Overlay a region's significant edges on one study's normalized GWAS results."""
        return network.overlay(
            _with_study_column(gwas),
            *self._in_region(chromosome, start, end, threshold)
        ).drop("search_id")

    def window_edges(
        self,
        chromosome: int,
        min_mb: float,
        max_mb: float,
        threshold: int = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Return the significant edges strictly inside a window selected on a plot."""
        start = math.floor(min_mb * 1e6)
        end = math.ceil(max_mb * 1e6)
        fact, dim_gene, region = self._in_region(chromosome, start, end, threshold)
        selection = region.withColumns(
            {"min_mb": lit(float(min_mb)), "max_mb": lit(float(max_mb))}
        )
        return network.links_to_edges(
            network.get_selected_links(fact, dim_gene, selection)
        ).drop("search_id")

    def gwas_track(
        self,
        gwas: DataFrame,
        chromosome: int,
        start: int,
        end: int,
        annotation: DataFrame,
    ) -> DataFrame:
        """Return the caption and protein-coding gene track for one study's results in a region."""
        *_, region = self._in_region(chromosome, start, end)
        return build_gene_track(_with_study_column(gwas), region, annotation).drop(
            "search_id"
        )

    def peak_densities(
        self, gwas: DataFrame, chromosome: int, start: int, end: int
    ) -> DataFrame:
        """Compute each gene's association strength density under a study's peak, along with the null distribution."""
        fact, dim_gene, region = self._in_region(chromosome, start, end)
        gwas_peaks = peaks.find_peaks(_with_study_column(gwas), region)
        return peaks.compute_gene_densities(
            fact, dim_gene, gwas_peaks, with_null=True
        ).drop("search_id")

    def peak_profile(
        self, gwas: DataFrame, chromosome: int, start: int, end: int
    ) -> DataFrame:
        """Count the associations per gene under a study's peak in a region."""
        fact, dim_gene, region = self._in_region(chromosome, start, end)
        return peaks.count_qtls_per_gene(
            fact, dim_gene, peaks.find_peaks(_with_study_column(gwas), region)
        ).drop("search_id")

    def _of_gene(
        self, fact: DataFrame, symbol: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        search_term = create_single_row_df(self._spark, term=upper(lit(symbol)))
        genes = gene_search.find_genes(self._star.dim_gene, search_term)
        return prefilter_by_keys(fact, genes, "gene_id"), genes, self._star.dim_tissue

    def _near(
        self, rsid: str, catalogue: DataFrame, radius: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        sites = variant_search.find_sites(
            create_single_row_df(self._spark, rsid=rsid),
            catalogue.filter(col("snp") == rsid),
        )
        fact = prefilter_by_ranges(
            self._star.fact_qtl, sites, col("pos") - radius, col("pos") + radius
        )
        return fact, sites, self._star.dim_gene

    def _in_region(
        self, chromosome: int, start: int, end: int, threshold: int = DEFAULT_THRESHOLD
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        bounds = {
            name: lit(bound).cast("long") for name, bound in zip(BOUNDS, (start, end))
        }
        region = create_single_row_df(
            self._spark,
            search_id=1,
            study=_SEARCH_STUDY_NAME,
            chromosome=chromosome,
            threshold=threshold,
            **bounds
        )
        return (
            prefilter_by_ranges(self._star.fact_qtl, region, *map(col, BOUNDS)),
            self._star.dim_gene,
            region,
        )


def _with_study_column(gwas: DataFrame) -> DataFrame:
    return gwas.withColumn("study", lit(_SEARCH_STUDY_NAME))
