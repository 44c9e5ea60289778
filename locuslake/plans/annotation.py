"""Filters for a gene annotation snapshot, and audits that explain why gene joins drop or duplicate rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    upper,
)

from locuslake.functions.genome import PROTEIN_CODING, is_autosome, is_primary_contig
from locuslake.operators.components import linked_groups
from locuslake.operators.joins import balanced_join
from locuslake.operators.sizing import materialize_for_broadcast

LOCATION_COLUMNS = ["chromosome_name", "start_position", "end_position"]


def filter_primary_contigs(annotation_df: DataFrame) -> DataFrame:
    """Return genes on primary chromosomes, including X, Y and MT."""
    return annotation_df.filter(is_primary_contig(col("chromosome_name")))


def filter_autosomes(annotation_df: DataFrame) -> DataFrame:
    """Return genes on chromosomes 1 to 22, the only ones tested for associations."""
    return annotation_df.filter(is_autosome(col("chromosome_name")))


def filter_symbols(annotation_df: DataFrame, symbols: Collection[str]) -> DataFrame:
    """Return genes matching a short list of HGNC symbols. For a table of symbols, use `annotate_symbols`."""
    return annotation_df.filter(col("hgnc_symbol").isin(list(symbols)))


def filter_biotype(genes_df: DataFrame, biotype: str = PROTEIN_CODING) -> DataFrame:
    """Return genes of the given biotype."""
    return genes_df.filter(col("gene_biotype") == biotype)


def annotate_symbols(
    annotation_df: DataFrame, lookup_df: DataFrame, symbol_col: str = "gene_symbol"
) -> DataFrame:
    """Return annotation rows whose HGNC symbol is non-empty and occurs in `symbol_col` of `lookup_df`."""
    symbols_df = (
        lookup_df.select(col(symbol_col).alias("hgnc_symbol"))
        .filter(col("hgnc_symbol") != "")
        .distinct()
    )
    return balanced_join(
        annotation_df, materialize_for_broadcast(symbols_df), "hgnc_symbol", "left_semi"
    )


def annotate_accessions(annotation_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return annotation rows for the `ensembl_id` values in `lookup_df`. An accession may match several rows."""
    accessions_df = lookup_df.select(
        col("ensembl_id").alias("ensembl_gene_id")
    ).distinct()
    return balanced_join(annotation_df, accessions_df, "ensembl_gene_id", "left_semi")


def find_unannotated_genes(genes_df: DataFrame, annotation_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `genes_df` whose `gene_symbol` is empty or matches no HGNC symbol."""
    symbols_df = (
        annotation_df.select(col("hgnc_symbol").alias("gene_symbol"))
        .filter(col("gene_symbol") != "")
        .distinct()
    )
    return (
        balanced_join(genes_df, symbols_df, "gene_symbol", "left_anti")
        .select(*genes_df.columns)
        .distinct()
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows for each non-null key as `n_rows`."""
    return df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n_rows"))


def find_duplicate_mappings(
    annotation_df: DataFrame, key: str = "ensembl_gene_id"
) -> DataFrame:
    """Return all rows with a duplicate key, adding `n_rows` and whether they share one location (`same_place`)."""
    same_location = F.min(struct(*LOCATION_COLUMNS)) == F.max(struct(*LOCATION_COLUMNS))
    key_stats_df = annotation_df.groupBy(key).agg(
        count("*").alias("n_rows"), same_location.alias("same_place")
    )
    return balanced_join(
        annotation_df, materialize_for_broadcast(key_stats_df.filter("n_rows > 1")), key
    )


def rank_duplicated_symbols(annotation_df: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank the `top_n` HGNC symbols by row count and list the contigs of each."""
    contig = col("chromosome_name")
    with_symbol_df = annotation_df.filter(col("hgnc_symbol") != "")
    top_df = (
        count_by_key(with_symbol_df, "hgnc_symbol")
        .orderBy(desc("n_rows"), "hgnc_symbol")
        .limit(top_n)
    )
    sorted_symbols = sort_array(collect_list(struct(-col("n_rows"), "hgnc_symbol")))
    ranks_df = top_df.agg(sorted_symbols["hgnc_symbol"].alias("symbols")).select(
        posexplode("symbols").alias("i", "hgnc_symbol")
    )
    # The limit bounds the size of the broadcast table.
    return (
        with_symbol_df.join(broadcast(ranks_df), "hgnc_symbol")
        .groupBy((col("i") + 1).alias("symbol_rank"), "hgnc_symbol")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_autosome(contig)).alias("n_autosomal"),
            sort_array(collect_set(contig)).alias("contigs"),
        )
    )


def count_genes_by_stage(
    matrix_genes_df: DataFrame, annotation_df: DataFrame
) -> DataFrame:
    """Return one row of gene counts by stage, from the matrix lines through the annotation join to the autosomes."""
    pairs_df = matrix_genes_df.groupBy("gene_symbol", "matrix_id").count()
    symbols_df = pairs_df.groupBy("gene_symbol").agg(
        F.sum("count").alias("n_lines"), count("*").alias("n_pairs")
    )
    contig = col("chromosome_name")
    annotated_df = (
        annotation_df.filter(col("hgnc_symbol") != "")
        .groupBy(col("hgnc_symbol").alias("gene_symbol"))
        .agg(
            count("*").alias("n_annotated"),
            count_if(is_primary_contig(contig)).alias("n_primary"),
            count_if(is_autosome(contig)).alias("n_autosomal"),
        )
    )
    counts_df = (
        symbols_df.withColumn("n_symbols", lit(1))
        .join(annotated_df, "gene_symbol", "left")
        .drop("gene_symbol")
    )
    return counts_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns)
    )


def find_identity_groups(dim_gene: DataFrame, annotation_df: DataFrame) -> DataFrame:
    """Group accessions into connected components linked by shared stored or current symbols (case-insensitive)."""
    symbols_df = dim_gene.select("ensembl_id", "gene_symbol").union(
        annotation_df.select("ensembl_gene_id", "hgnc_symbol")
    )
    edges_df = symbols_df.select(
        "ensembl_id", upper(nullif("gene_symbol", lit(""))).alias("symbol")
    )
    return linked_groups(edges_df, "ensembl_id", ["symbol"]).toDF(
        "ensembl_id", "group_id", "n_ids", "n_symbols"
    )
