"""Edge-case tests for column expressions."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from locuslake.functions import evidence, genome, identifiers, text
from tests.building import make_df


def apply_column_function(spark, function, data_type, values) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def variant_fault(snp_id):
    return identifiers.variant_id_error(identifiers.variant_tokens(snp_id))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.to_number,
            {
                "1": 1,
                "-.5": -0.5,
                "+2.": 2,
                "1E-60": 1e-60,
                "NaN": None,
                "1,5": None,
                "1\n": None,
            },
        ),
        (
            text.to_number,
            {
                "": None,
                " 1": None,
                "1d": None,
                "1e": None,
                ".": None,
                "Infinity": None,
                None: None,
            },
        ),
        (
            identifiers.strip_version,
            {
                "ENSG01.12": "ENSG01",
                "ENSG01": "ENSG01",
                "a.b.c": "a",
                ".1": "",
                None: None,
            },
        ),
        (
            identifiers.file_key,
            {
                "Fat_Flank_layer_left_Analysis_cis-eQTLs.txt": "Fat Flank layer ",
                "eQTLs.txt": "",
            },
        ),
        (
            identifiers.tissue_stub,
            {
                "Brain - Caudate (basal ganglia)": "Brain Caudate (b",
                "Gum": "Gum",
                None: None,
            },
        ),
        (
            variant_fault,
            {
                "16_500_A_GTT_b37": None,
                "1_alt_5_A__b37": None,
                "X_500_A_G_b37": "bad_chromosome",
            },
        ),
        (
            variant_fault,
            {
                "16_500_A_G": "too_few_tokens",
                None: "too_few_tokens",
                "1_5\n_A_G_b37": "bad_position",
            },
        ),
        (
            genome.strip_chr,
            {"chr16": "16", "16": "16", "chrchr1": "chr1", "CHR1": "CHR1", "chr": ""},
        ),
        (
            genome.chromosome_number,
            {"16": 16, "23": 23, "06": None, "X": None, " 1": None, "9" * 12: None},
        ),
        (
            genome.prefixed_autosome,
            {"chr1": 1, "chr22": 22, "chr23": None, "1": None, "chr1_alt": None},
        ),
        (
            genome.is_primary_contig,
            {"1": True, "X": True, "MT": True, "HG1_PATCH": False},
        ),
    ],
)
def test_string_parsing(spark, function, expected):
    assert apply_column_function(spark, function, "string", expected) == list(
        expected.values()
    )


def test_generates_all_substrings_up_to_max_length(spark):
    [result] = apply_column_function(
        spark, lambda value: identifiers.substrings(value, 2), "string", ["abβa"]
    )
    assert sorted(result) == ["", "a", "ab", "b", "bβ", "β", "βa"]


def test_zero_pvalue_has_finite_association_and_point_weight(spark):
    values = [0.0, 1.0, -9.0, None]
    assert apply_column_function(spark, evidence.association, "double", values) == [
        20,
        0,
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda p: evidence.association(p, evidence.GWAS_FLOOR), "double", [0.0]
    ) == [50]
    assert apply_column_function(spark, evidence.point_weight, "double", values) == [
        pytest.approx(1e25),
        1,
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda p: evidence.edge_weight(p, 0.0), "double", [0.0, 0.5]
    ) == [None, 2]


def test_threshold_cutoffs_match_float_literals_exactly(spark):
    cutoffs = apply_column_function(
        spark, evidence.threshold_cutoff, "int", [None, *range(-1, 30)]
    )
    assert cutoffs == [1e-4, *(float(f"1e{-threshold}") for threshold in range(-1, 30))]


def test_null_density_starts_at_cutoff(spark):
    densities = apply_column_function(
        spark, evidence.chance_density, "double", [1.0, 2 - 1e-13, 3.0]
    )
    assert densities == pytest.approx([0, 2.302585, 0.2302585])


def test_z_scores_approximate_normal_quantiles(spark):
    pvalues = [1.0, 0.5, 0.05, 5e-8, 1e-100]
    scores = apply_column_function(
        spark,
        lambda p: evidence.z_score(p, 1e-100),
        "double",
        [*pvalues, 0.0, math.nan],
    )
    expected = [-NormalDist().inv_cdf(p / 2) for p in [*pvalues, 1e-100]]
    assert scores == pytest.approx([*expected, None], abs=0.00045)


def test_midpoints_are_fractional_and_node_positions_round_half_up(spark):
    assert apply_column_function(
        spark, lambda end: genome.gene_midpoint(lit(100), end), "long", [201]
    ) == [150.5]
    assert apply_column_function(
        spark, genome.round_half_up, "double", [150.5, 151.5, 150.0]
    ) == [151, 152, 150]


def test_region_labels_use_plain_decimal_notation(spark):
    expected_mb = {
        0: "0",
        1: "0.000001",
        1_250_000: "1.25",
        100_000_000: "100",
        2**63 - 1: "9223372036854.775807",
    }
    labels = apply_column_function(
        spark, lambda end: genome.region_label(lit(6), lit(0), end), "long", expected_mb
    )
    assert labels == [f"Chromosome 6 : 0 MB - {end} MB" for end in expected_mb.values()]
