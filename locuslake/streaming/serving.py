"""Streaming queries that maintain serving tables: the top tissues per gene and the genes near searched variants."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from locuslake.operators.joins import balanced_join
from locuslake.operators.pushdown import prefilter_by_ranges
from locuslake.operators.sizing import materialize_for_broadcast
from locuslake.plans.facts import SITE_KEY, with_tissue
from locuslake.plans.requests import get_rsid_searches
from locuslake.plans.tissue_ranking import TOP_TISSUES
from locuslake.plans.variant_search import (
    NEARBY_RADIUS,
    find_sites,
    find_genes_near_sites,
)
from locuslake.schemas import DOUBLE, INT, LONG, TEXT, columns
from locuslake.scratch import materialize
from locuslake.sources.table import Table
from locuslake.streaming.micro_batches import UpsertTable, append_once, start

TISSUE_SCORE_SCHEMA = columns(
    min_pvalue=DOUBLE, tissue_id=LONG, smtsd=TEXT, n_rows=LONG
)
RANKING_SCHEMA = columns(
    gene_id=LONG, batch=LONG, tissues=ArrayType(TISSUE_SCORE_SCHEMA)
)
SEARCH_RESULTS_SCHEMA = columns(
    search_id=LONG, rsid=TEXT, n_genes=INT, genes=ArrayType(TEXT)
)
GENE_SITES_SCHEMA = columns(bin=LONG, chromosome=INT, build_37_pos=LONG, gene_id=LONG)

# Bins of 2**23 bases split the human genome into about 400 partition directories.
SITE_BIN_BITS = 23


class TissueRanking:
    """Incrementally maintain each gene's `top` most significant tissues at `path` as associations are appended.

    Spark's state store holds a score per gene and tissue, and emits the scores that changed. Scores only improve,
    so a gene's new top tissues are always among its previous top tissues and its updated tissues.
    """

    def __init__(self, spark: SparkSession, path: str, top: int = TOP_TISSUES) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._top = top
        self._genes = UpsertTable(
            Table(spark, f"{path}/genes", RANKING_SCHEMA, sort_keys=("gene_id",)),
            ["gene_id"],
            ["-batch"],
        )

    def follow(
        self, fact_qtl: DataFrame, dim_tissue: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the ranking from a stream of fact rows."""
        grouped = fact_qtl.filter("pvalue IS NOT NULL").groupBy("gene_id", "tissue_id")
        scores_df = grouped.agg(
            F.min("pvalue").alias("min_pvalue"), count("*").alias("n_rows")
        )

        def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = materialize(batch_df)
            previous_top_df = self._genes.read(updates_df).select(
                "gene_id", inline("tissues")
            )
            candidates_df = (
                with_tissue(updates_df, dim_tissue.drop("smts"))
                .unionByName(previous_top_df)
                .groupBy("gene_id", "tissue_id", "smtsd")
                .agg(
                    F.min("min_pvalue").alias("min_pvalue"),
                    F.max("n_rows").alias("n_rows"),
                )
            )
            # The collected list is bounded: at most one entry per tissue.
            top_tissues = F.slice(
                sort_array(collect_list(struct(*TISSUE_SCORE_SCHEMA.names))),
                1,
                self._top,
            )
            self._genes.upsert(
                candidates_df.groupBy("gene_id").agg(
                    top_tissues.alias("tissues"), lit(batch_id).alias("batch")
                )
            )

        return start(scores_df, update_ranking, self._checkpoint, interval, "update")

    def read(self) -> DataFrame:
        """Return one row per gene and `tissue_rank`."""
        ranked_df = self._genes.read().select(
            "gene_id", posexplode("tissues").alias("place", "tissue")
        )
        tissue_columns = (
            f"tissue.{name}" for name in ("tissue_id", "smtsd", "min_pvalue", "n_rows")
        )
        return ranked_df.select(
            "gene_id", (col("place") + 1).alias("tissue_rank"), *tissue_columns
        )


class VariantSearchResults:
    """Maintain one result per variant search at `path`, listing the genes with an association near the variant.

    The fact table is scanned once to build a lookup table of distinct genes and positions. Each micro-batch reads only
    the partitions of that table that cover its variants.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._answers = Table(spark, f"{path}/answers", SEARCH_RESULTS_SCHEMA)
        self._sites = Table(
            spark,
            f"{path}/sites",
            GENE_SITES_SCHEMA,
            batch_keys=("bin",),
            sort_keys=("build_37_pos",),
        )

    def follow(
        self,
        searches: DataFrame,
        variants: DataFrame,
        fact_qtl: DataFrame,
        dim_gene: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query that processes a stream of searches."""
        gene_sites_df = self._sites_of(fact_qtl)
        bounds = col("pos") - NEARBY_RADIUS, col("pos") + NEARBY_RADIUS

        def process_searches(batch_df: DataFrame, batch_id: int) -> None:
            variant_sites_df = materialize(
                find_sites(batch_df.select("rsid").dropna().distinct(), variants)
            )
            # Safe to collect: at most one row per genomic bin.
            bins = (
                variant_sites_df.select(
                    explode(array(*map(_site_bin, bounds))).alias("bin")
                )
                .distinct()
                .collect()
            )
            pruned_df = prefilter_by_ranges(
                gene_sites_df.filter(col("bin").isin([row.bin for row in bins])),
                variant_sites_df,
                *bounds,
            )
            genes_by_rsid = find_genes_near_sites(
                pruned_df, variant_sites_df, dim_gene
            ).groupBy("rsid")
            matches_df = materialize_for_broadcast(
                genes_by_rsid.agg(
                    sort_array(collect_list("gene_symbol")).alias("found")
                )
            )
            genes = coalesce("found", array())
            results_df = balanced_join(batch_df, matches_df, "rsid", "left")
            append_once(
                self._answers,
                results_df.withColumns({"genes": genes, "n_genes": size(genes)}),
                batch_id,
            )

        return start(
            get_rsid_searches(searches), process_searches, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the search results written so far."""
        return self._answers.read()

    def _sites_of(self, fact_qtl: DataFrame) -> DataFrame:
        """Return the gene site lookup table, reusing it across restarts if the fact table's files are unchanged."""
        input_files = sorted(fact_qtl.inputFiles())
        fingerprint = sha256("\n".join(input_files).encode()).hexdigest()[:16]
        if not input_files or not any(
            load.endswith(fingerprint) for load in self._sites.loads()[-1:]
        ):
            sites_df = fact_qtl.select("gene_id", *SITE_KEY).dropna().distinct()
            self._sites.rewrite(
                sites_df.withColumn("bin", _site_bin(col("build_37_pos"))),
                label=fingerprint,
            )
        return self._sites.read()


def _site_bin(position: Column) -> Column:
    chromosome_prefix = shiftleft(col("chromosome").cast("long"), 64 - SITE_BIN_BITS)
    return chromosome_prefix.bitwiseXOR(shiftright(position, SITE_BIN_BITS))
