"""Schemas for the warehouse tables and their inputs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
FINGERPRINT = DecimalType(38, 0)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


# The star schema.
GENE_LIST = columns(
    ensembl_id=TEXT,
    gene_symbol=TEXT,
    chromosome=INT,
    start_pos=LONG,
    end_pos=LONG,
    gene_biotype=TEXT,
)
DIM_GENE = StructType(columns(gene_id=LONG).fields + GENE_LIST.fields)
DIM_TISSUE = columns(tissue_id=LONG, smts=TEXT, smtsd=TEXT)
DIM_DATA_SOURCE = columns(source_id=LONG, source_name=TEXT, source_description=TEXT)
FACT_QTL = columns(
    gene_id=LONG,
    tissue_id=LONG,
    chromosome=INT,
    build_37_pos=LONG,
    a1=TEXT,
    a2=TEXT,
    beta=DOUBLE,
    tstat=DOUBLE,
    pvalue=DOUBLE,
    source_id=LONG,
)
FACT_EXPR = columns(
    gene_id=LONG, tissue_id=LONG, source_id=LONG, rpkm=DOUBLE, sample_id=TEXT
)

# The legacy string-keyed fact table from early releases, and the compact tables it migrates to.
LEGACY_QTL = columns(
    ensembl_id=TEXT,
    tissue=LONG,
    build_37_pos=LONG,
    beta=DOUBLE,
    tstat=DOUBLE,
    pvalue=DOUBLE,
    source_name=TEXT,
)
COMPACT_QTL = columns(
    gene_id=LONG,
    tissue=LONG,
    chromosome=INT,
    build_37_pos=LONG,
    beta=DOUBLE,
    tstat=DOUBLE,
    pvalue=DOUBLE,
    source_name=TEXT,
)
COMPACT_GENE = columns(
    gene_id=LONG,
    ensembl_id=TEXT,
    gene_symbol=TEXT,
    chromosome_name=TEXT,
    start_pos=LONG,
    end_pos=LONG,
)

# Raw input files.
QTL_FILE = columns(
    ensembl_id=TEXT, snp_id=TEXT, beta=DOUBLE, tstat=DOUBLE, pvalue=DOUBLE
)
QTL_LINES = extend_schema(
    QTL_FILE, file_name=TEXT, modified_at=LONG, line_fault=TEXT, line=TEXT
)
QTL_RAW = columns(
    file_name=TEXT,
    ensembl_id=TEXT,
    snp_id=TEXT,
    beta=DOUBLE,
    tstat=DOUBLE,
    pvalue=DOUBLE,
    written_at=TIME,
)
INBOX_LINES = columns(file_name=TEXT, folder=TEXT, line_no=LONG, line=TEXT)
SAMPLE_ATTRIBUTES = columns(
    sampid=TEXT, smts=TEXT, smtsd=TEXT, rna_quality=DOUBLE, notes=TEXT
)
SAMPLE_METADATA = columns(sample_id=TEXT, smts=TEXT, smtsd=TEXT)

# Snapshots of external reference catalogues.
GENE_ANNOTATION = columns(
    ensembl_gene_id=TEXT,
    hgnc_symbol=TEXT,
    chromosome_name=TEXT,
    start_position=LONG,
    end_position=LONG,
    external_gene_name=TEXT,
    gene_biotype=TEXT,
)
VARIANT_POSITIONS = columns(snp=TEXT, chr=TEXT, pos=LONG, strand=TEXT)

# User uploads and search requests.
GWAS_SUMMARY = columns(
    study=TEXT, snp=TEXT, chr=TEXT, pos=LONG, p=DOUBLE, effect=DOUBLE, sample_size=INT
)
GWAS_UPLOAD = columns(
    file_name=TEXT,
    line_no=LONG,
    chromosome=TEXT,
    build_37_pos=LONG,
    pvalue=DOUBLE,
    extras=ArrayType(TEXT),
)
LOCATED_UPLOAD = columns(
    file_name=TEXT,
    line_no=LONG,
    located_by=TEXT,
    chromosome=TEXT,
    build_37_pos=LONG,
    pvalue=DOUBLE,
)
SEARCHES = columns(
    search_id=LONG,
    kind=TEXT,
    term=TEXT,
    study=TEXT,
    chromosome=INT,
    start_pos=LONG,
    end_pos=LONG,
    threshold=INT,
    min_mb=DOUBLE,
    max_mb=DOUBLE,
    searched_at=TIME,
)

# Load audit and quarantine tables.
LINE_COUNTS = dict.fromkeys(
    ["n_lines", "n_filtered", "n_rejected", "n_unknown_gene", "n_stored"], LONG
)
LOADED_FILES = columns(
    source_id=LONG,
    tissue_id=LONG,
    file_name=TEXT,
    stream=TEXT,
    modified_at=LONG,
    fingerprint=FINGERPRINT,
    **LINE_COUNTS,
)
LOADED_SAMPLES = columns(
    source_id=LONG, file_name=TEXT, sample_id=TEXT, fingerprint=FINGERPRINT
)
LOADED_UPLOADS = columns(file_name=TEXT, fingerprint=FINGERPRINT)
CHANGED_MATRICES = columns(source_id=LONG, file_name=TEXT, fingerprint=FINGERPRINT)
MIGRATED_SLICES = columns(tissue=LONG, bucket=INT)
FILE_REPORT = columns(
    file_name=TEXT,
    file_key=TEXT,
    n_matches=INT,
    status=TEXT,
    tissue_id=LONG,
    source_id=LONG,
)
UNMATCHED_SAMPLES = columns(sample_id=TEXT, status=TEXT, source_id=LONG)
REJECTED_QTLS = extend_schema(
    QTL_FILE, file_name=TEXT, reject_reason=TEXT, source_id=LONG, line=TEXT
)
QUARANTINED_QTLS = extend_schema(FACT_QTL, reject_reason=TEXT, origin=TEXT)
QUARANTINED_EXPRESSION = extend_schema(FACT_EXPR, reject_reason=TEXT, origin=TEXT)
UNKNOWN_MATRIX_GENES = columns(
    file_name=TEXT, line_no=LONG, ensembl_id=TEXT, gene_symbol=TEXT, source_id=LONG
)
REJECTED_CELLS = columns(
    file_name=TEXT,
    line_no=LONG,
    column_no=INT,
    sample_id=TEXT,
    cell=TEXT,
    source_id=LONG,
)
REJECTED_LINES = columns(file_name=TEXT, line_no=LONG, line=TEXT, reject_reason=TEXT)
REJECTED_UPLOADS = columns(file_name=TEXT, missing_columns=ArrayType(TEXT))
