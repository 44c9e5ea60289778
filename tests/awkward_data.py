"""Small, seeded test tables covering the edge cases that the schemas allow. All data is synthetic.

Includes values at and around every threshold and boundary, deliberately malformed text, duplicate rows and skewed
keys: one gene, one position and one region each account for about a third of their table.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from locuslake.sources.dataset import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
FAR = 5_000_000_000
QTL_FILE_SUFFIX = "_Analysis_cis-eQTLs.txt"

CHROMOSOMES = [1, 1, 1, 2, 22, 23]
POSITIONS = [
    centre + offset
    for centre in (65_536, 1_000_000, FAR)
    for offset in (
        -20_000,
        -19_999,
        -51,
        -50,
        -1,
        0,
        1,
        50,
        51,
        7_000,
        19_999,
        20_000,
        30_000,
    )
]
PVALUES = [
    None,
    0.0,
    1e-300,
    1e-21,
    5e-8,
    1e-7,
    1e-5,
    1e-5,
    1e-4,
    9.99e-5,
    1e-3,
    0.01,
    0.05,
    0.1,
    0.5,
    1.0,
    1.5,
    -9.0,
]
EFFECTS = [None, -1.5, 0.0, 0.25, 2.0]
ALLELES = [None, "", "A", "a", "G", " T ", 'C,"G"', "#", "NA", "ACGT" * 80]
SYMBOLS = [
    "ALPHA",
    "alpha",
    "BETA ",
    "BETA",
    "Gène7",
    "x' OR '1'='1",
    "%",
    'A,"B"',
    "",
    "NA",
]
SYMBOLS += ["Ω", "𝔊", "ｚ", "the null"]
ACCESSIONS = [f"ENSG{i:02d}" for i in range(16)]
BIOTYPES = [None, "protein_coding", "protein_coding", "Protein_coding", "miRNA"]
STUDIES = ["girth", "girth", "sleep", "Girth"]
RSIDS = [f"rs{i}" for i in range(40)]
SAMPLES = [f"S-{i}" for i in range(16)]

TISSUES = [
    (1, "Blood", "Pooled Blood"),
    (2, "Brain", "Brain - Outer rind"),
    (3, "Colon", "Colon - Rising loop"),
    (4, "Colon", "Colon - Falling loop"),
    (7, "Gland", "Gland - β islet, rim"),
    (8, "Odd", "100% [a+b] {c}*?"),
    (9, "Odd", ' two\nlines "quoted" \\ '),
    (23, "Stomach", "Stomach"),
    (38, "Brain", "Brain - Ridge (deep nuclei)"),
    (56, None, "Unsorted swab"),
    (57, "Blood", ""),
    (58, "Skin", None),
    (FAR, "Skin", None),
]
BLANK_ATTRIBUTES = [
    (SAMPLES[-1], "", "Unsorted swab", None, None),
    (SAMPLES[-2], None, "Unsorted swab", None, None),
]
FILE_NAMES = [
    *(
        f"{name}{QTL_FILE_SUFFIX}"
        for name in (
            "Pooled_Blood",
            "Pooled_Blood",
            "Brain_Outer_rind",
            "Brain_Outer_rind_topup",
        )
    ),
    *(
        f"{name}{QTL_FILE_SUFFIX}"
        for name in (
            "Colon",
            "Gland_β_islet,_r",
            "100%_[a+b]_{c}*?",
            "Brain_Ridge_deep_nuclei",
        )
    ),
    *(
        f"{name}{QTL_FILE_SUFFIX}"
        for name in ("Stomach", "stomach", "Unsorted swab", "_swab", "")
    ),
    "old_eQTLs.txt",
    "notes.txt",
    "Stomach.TXT",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "dim_tissue": TISSUES,
        "dim_gene": [generator.gene(gene_id) for gene_id in (*range(1, 22), FAR)],
        "fact_qtl": generator.rows(generator.qtl, 1500),
        "fact_expr": generator.rows(generator.level, 700),
        "legacy_qtl": generator.rows(generator.legacy_qtl, 200),
        "qtl_raw": generator.rows(generator.raw_qtl, 900),
        "inbox_lines": generator.inbox(),
        "sample_attributes": [
            *generator.rows(generator.attributes, 20),
            *BLANK_ATTRIBUTES,
        ],
        "gene_annotation": generator.rows(generator.annotation, 70),
        "variant_positions": generator.rows(generator.variant, 90),
        "gwas_summary": generator.rows(generator.gwas_result, 400),
        "searches": [generator.search(search_id) for search_id in range(1, 100)],
    }


class _RandomDataGenerator(random.Random):
    def rows(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10) + rows[:1] * (count // 10)

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            hours=self.choice([0, 1, 200]), microseconds=self.choice([-1, 0, 0, 1])
        )

    def site(self) -> tuple[int, int]:
        return (
            (1, 1_000_000)
            if self.random() < 1 / 3
            else (self.choice(CHROMOSOMES), self.choice(POSITIONS))
        )

    def stretch(self) -> tuple[int, int]:
        start = self.choice(POSITIONS)
        return start, start + self.choice([-5, 0, 1, 50, 20_001, 400_000, FAR])

    def pvalue(self) -> float | None:
        return (
            self.choice(PVALUES)
            if self.random() < 0.5
            else float(f"{10 ** -self.uniform(0, 9):.2e}")
        )

    def ids(self) -> tuple[int, int]:
        return self.skewed([*range(1, 25), FAR]), self.choice(
            [*(tissue[0] for tissue in TISSUES), 99]
        )

    def names(self, index: int) -> tuple[str, str]:
        return ACCESSIONS[index % 13], SYMBOLS[index % len(SYMBOLS)]

    def gene(self, gene_id: int) -> tuple:
        return (
            gene_id,
            *self.names(gene_id),
            self.choice(CHROMOSOMES),
            *self.stretch(),
            self.choice(BIOTYPES),
        )

    def qtl(self) -> tuple:
        statistics = self.choice(EFFECTS), self.choice(EFFECTS), self.pvalue()
        return (
            *self.ids(),
            *self.site(),
            self.skewed(ALLELES),
            self.skewed(ALLELES),
            *statistics,
            self.randint(1, 3),
        )

    def level(self) -> tuple:
        rpkm = self.choice(
            [
                0.0,
                0.0,
                1.0,
                -2.0,
                9000.0,
                *(round(self.lognormvariate(1, 1), 2) for _ in range(9)),
            ]
        )
        return *self.ids(), self.randint(1, 3), rpkm, self.choice([None, "", *SAMPLES])

    def legacy_qtl(self) -> tuple:
        keys = (
            self.skewed([*ACCESSIONS, None]),
            self.choice([None, 1, 2, 99]),
            self.choice([None, *POSITIONS[:9]]),
        )
        source = self.choice(
            [None, "", "Atlas pilot", "atlas pilot", "Atlas pilot ", "Harbour"]
        )
        return *keys, self.choice(EFFECTS), self.choice(EFFECTS), self.pvalue(), source

    def raw_qtl(self) -> tuple:
        versioned_accessions = [
            f"{accession}.{self.randint(1, 2)}" for accession in ACCESSIONS
        ]
        gene = self.skewed([*versioned_accessions, "ENSG02", None, "", ".1"])
        malformed_ids = [
            None,
            "",
            "rs1",
            "X_5_A_G_b37",
            "chr1_5_A_G_b37",
            "1_5_A_G",
            "1_NA_A_G_b37",
            "123_5_A_G_b37",
        ]
        malformed_ids += [
            f"1_{'9' * 19}_A_G_b37",
            " 1_5_A_G_b37",
            "١_5_A_G_b37",
            "1_5 _A_G_b37",
            '"1_5_A_G_b37',
            "____",
        ]
        edge_case_ids = [
            "1_alt2_5_A_G_b37",
            "01_007_A__b37",
            f"99_{'9' * 18}_A_G_",
            '2_5_ "A_G,\\_b37',
        ]
        typical_ids = [
            f"{chromosome}_{POSITIONS[index]}_A_G_b37"
            for chromosome in (1, 12)
            for index in range(3)
        ]
        variant = self.choice(
            self.choice([malformed_ids, edge_case_ids, typical_ids, typical_ids])
        )
        statistics = [self.choice(EFFECTS), self.choice(EFFECTS), self.pvalue()]
        statistics = [
            math.nan if self.random() < 0.05 else value for value in statistics
        ]
        return self.choice(FILE_NAMES), gene, variant, *statistics, self.moment()

    def attributes(self) -> tuple:
        edge_cases = [
            (None, "Stomach"),
            ("", "Stomach"),
            ("Colon", ""),
            ("Brain", None),
            (None, None),
            ("Ear", 'Ear\t"in" '),
        ]
        tissue_names = self.choice(
            [
                *(tissue[1:] for tissue in TISSUES),
                *edge_cases,
                ("Gut", "Esophagus - Mucosa"),
            ]
        )
        return (
            self.choice([None, *SAMPLES[:-4]]),
            *tissue_names,
            self.choice(EFFECTS),
            self.choice([None, 'a\t"b"\r\nc']),
        )

    def annotation(self) -> tuple:
        accession, symbol = self.names(self.randrange(30))
        contig = self.choice(
            ["1", "1", "1", "2", "22", "23", "01", "X", "MT", "FIX1_PATCH"]
        )
        display_name = self.choice([None, symbol])
        official_symbol = self.choice([None, *[symbol] * 5])
        return (
            accession,
            official_symbol,
            contig,
            *self.stretch(),
            display_name,
            self.choice(BIOTYPES),
        )

    def variant(self) -> tuple:
        chromosome, position = self.site()
        contig = self.choice(
            [*[f"chr{chromosome}"] * 8, "1", "chrX", "chr01", "chr1_alt", "chrchr1"]
        )
        return self.skewed(RSIDS[:-3]), contig, position, self.choice([None, "+"])

    def gwas_result(self) -> tuple:
        chromosome, position = self.site()
        contig = self.choice(
            [
                *[f"chr{chromosome}", str(chromosome)] * 5,
                None,
                "X",
                "01",
                " 1",
                "chrchr1",
            ]
        )
        locus = contig, self.choice([None, *[position] * 9])
        pvalue = math.nan if self.random() < 0.05 else self.pvalue()
        return (
            self.choice(STUDIES),
            self.skewed([*RSIDS, None]),
            *locus,
            pvalue,
            0.1,
            self.choice([None, 0, 4000]),
        )

    def search(self, search_id: int) -> tuple:
        search_type = self.choice(["gene", "rsid", "region"])
        terms = (
            [*RSIDS, "RS1", "rs1 "]
            if search_type == "rsid"
            else [*SYMBOLS, "GÈNE7", "ALPHA ", "unknown"]
        )
        bounds = [
            self.stretch(),
            self.stretch(),
            (0, 2**63 - 1),
            (-(2**63), 1_000_000),
            (None, FAR),
            (0, None),
        ]
        region = (
            self.choice([*STUDIES, None]),
            self.choice([*CHROMOSOMES, None]),
            *self.choice(bounds),
        )
        region = ("girth", 1, 980_000, 1_030_000) if self.random() < 1 / 3 else region
        window = self.choice(
            [
                (None, 2.0),
                (0.0, None),
                (0.98, 1.0),
                (0.999999, 1.00005),
                (0.0, 1e9),
                (2.0, 1.0),
            ]
        )
        threshold = self.choice([None, -1, 0, 3, 4, 5, 7, 10])
        return (
            search_id,
            search_type,
            self.skewed([*terms, None, ""]),
            *region,
            threshold,
            *window,
            self.moment(),
        )

    def inbox(self) -> list[tuple]:
        files = {
            ("a.gct", "expression"): [
                "#1.2",
                "30\t9",
                *self.matrix(self.sample(SAMPLES, 9)),
            ],
            ("b.gct", "expression"): self.matrix(
                [*self.sample(SAMPLES, 16), SAMPLES[0], ""]
            ),
            ("no_samples.gct", "expression"): self.matrix([]),
            ("no_header.gct", "expression"): self.matrix(SAMPLES)[1:4],
            ("second.csv", "genes"): self.gene_list(),
            ("first.csv", "genes"): self.gene_list(),
            ("tabs.txt", "gwas"): self.upload("\t", ["SNP,id", "CHR", "POS", "P"]),
            ("commas.csv", "gwas"): self.upload(
                ",", ["p", "Pos", "chr", "P", "a b;c", ""]
            ),
            ("semicolons.csv", "gwas"): self.upload(";", ["CHR", "N", "POS", "P"]),
            ("spaces.txt", "gwas"): self.upload(" ", ["P", "POS", "CHR"]),
            ("incomplete.txt", "gwas"): self.upload(",", ["CHR", " POS", "P"]),
        }
        return [
            (*file_key, line_no, line)
            for file_key, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def number(self) -> str:
        edge_cases = [
            "NA",
            "NaN",
            "",
            "1,5",
            " 1",
            "1d",
            "0x1",
            "Infinity",
            "1e",
            ".",
            "+.5",
            "1.",
            "-0.25",
            "1E-3",
            "2e+2",
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.3
            else self.choice(["0", "1", f"{self.random():.3f}"])
        )

    def matrix(self, samples: list[str]) -> list[str]:
        header = "\t".join(["Name", "Description", *samples])
        lines = []
        for _ in range(30):
            accession, symbol = self.names(self.randrange(26))
            cells = [
                self.number()
                for _ in range(len(samples) + self.choice([0, 0, 0, -3, 2]))
            ]
            gene_fields = accession + self.choice(["", ".3"]), self.choice(
                [symbol, symbol.lower()]
            )
            lines.append("\t".join([*gene_fields, *cells]))
        return [header, *lines, "", "ENSG08.1", "\t", lines[0], header]

    def gene_list(self) -> list[str]:
        lines = ['"id","symbol","chromosome","start","end","type"']
        for _ in range(40):
            locus = (
                self.choice(["1", "07", "22", "X", "123"]),
                self.choice(["5", "5", "5", "NA", "-1", " 5"]),
                "9",
            )
            fields = [
                *self.names(self.randrange(40)),
                *locus,
                self.choice(["NA", "", 'a, "b" \\', " c "]),
                "surplus",
            ]
            quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
            csv_fields = [
                pair[1] if "," in pair[0] else self.choice(pair)
                for pair in zip(fields, quoted)
            ]
            lines.append(",".join(csv_fields[: self.choice([6, 6, 6, 6, 5, 7])]))
        return [*lines, "", "#ENSG77,HASH,1,5,9,"]

    def upload(self, delimiter: str, columns: list[str]) -> list[str]:
        def generate_field(column: str) -> str:
            if column.upper() == "CHR":
                return self.choice(["1", "chr2", "X", "chrchr3", "CHR4", "chr", ""])
            if column.upper() == "POS":
                return self.choice(
                    ["5", "007", "9" * 18, "5", "9" * 19, "-5", "1e3", ""]
                )
            return self.number()

        lines = [
            delimiter.join(
                map(generate_field, columns + self.choice([[], [], [], ["surplus"]]))
            )
            for _ in range(40)
        ]
        return [delimiter.join(columns), *lines, "", delimiter.join(columns), lines[0]]
