"""DuckDB SQL fragments shared by the query modules.

NaN is always checked explicitly with `isnan`: DuckDB may skip a comparison based on Parquet statistics, which omit NaN.
"""

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
AUTOSOMES = "(SELECT n::VARCHAR FROM range(1, 23) t(n))"

REGIONS_CTE = (
    "regions AS (SELECT * FROM searches WHERE kind = 'region' AND start_pos <= end_pos)"
)

REGION_GWAS_CTE = """
region_gwas AS (
    SELECT r.search_id, r.chromosome, w.snp, w.pos, CASE WHEN w.p BETWEEN 0 AND 1 AND NOT isnan(w.p) THEN w.p END AS p
    FROM regions r
    JOIN gwas_summary w ON w.study = r.study AND regexp_replace(w.chr, '^chr', '') = r.chromosome::VARCHAR
        AND w.pos BETWEEN r.start_pos AND r.end_pos
)"""

REGION_QTLS_CTE = """
region_qtls AS (
    SELECT r.search_id, r.start_pos, r.end_pos, r.min_mb, r.max_mb, f.*, g.gene_symbol,
        (g.start_pos + g.end_pos) / 2 AS gene_midpoint,
        f.pvalue = 0 OR f.pvalue > 0 AND f.pvalue < ('1e' || -coalesce(r.threshold, 4))::DOUBLE AS is_strong
    FROM regions r
    JOIN fact_qtl f ON f.chromosome = r.chromosome AND f.build_37_pos BETWEEN r.start_pos AND r.end_pos
    JOIN dim_gene g USING (gene_id)
)"""

GWAS_SITES_CTE = f"""
gwas_sites AS (
    SELECT study, try_cast(regexp_replace(chr, '^chr', '') AS INT) AS chromosome, pos, min(p) AS p
    FROM gwas_summary
    WHERE p BETWEEN 0 AND 1 AND NOT isnan(p) AND pos IS NOT NULL AND regexp_replace(chr, '^chr', '') IN {AUTOSOMES}
    GROUP BY ALL
)"""

VARIANT_POSITIONS_CTE = f"""
places AS (
    SELECT DISTINCT snp AS rsid, try_cast(chr[4:] AS INT) AS chromosome, pos
    FROM variant_positions
    WHERE snp IN (SELECT term FROM searches WHERE kind = 'rsid') AND chr[:3] = 'chr' AND chr[4:] IN {AUTOSOMES}
)"""

NEARBY_GENES_CTE = """
nearby_genes AS (
    SELECT DISTINCT rsid, gene_symbol
    FROM places p
    JOIN fact_qtl f ON f.chromosome = p.chromosome AND f.build_37_pos BETWEEN p.pos - 50 AND p.pos + 50
    JOIN dim_gene USING (gene_id)
)"""

MATRICES_CTE = f"""
headers AS (
    SELECT file_name, min(line_no) AS line_no, string_split(arg_min(line, line_no), chr(9)) AS names
    FROM inbox_lines WHERE folder = 'expression' AND starts_with(line, 'Name' || chr(9))
    GROUP BY file_name
),
sample_columns AS (
    SELECT file_name, unnest(range(3, len(names) + 1))::INT AS column_no, unnest(names[3:]) AS sample_id FROM headers
),
gene_lines AS (
    SELECT file_name, l.line_no, string_split(line, chr(9)) AS fields
    FROM inbox_lines l JOIN headers h USING (file_name)
    WHERE folder = 'expression' AND l.line_no > h.line_no AND line <> ''
),
cells AS (
    SELECT file_name, line_no, column_no, sample_id, fields[1] AS ensembl_id, fields[2] AS gene_symbol,
        CASE WHEN regexp_full_match(fields[column_no], {NUMBER_PATTERN}) THEN fields[column_no]::DOUBLE END AS rpkm
    FROM gene_lines JOIN sample_columns USING (file_name)
)"""

SAMPLE_TISSUES_CTE = """
sample_tissues AS (
    SELECT a.sampid AS sample_id, min(t.tissue_id) AS tissue_id
    FROM sample_attributes a
    LEFT JOIN dim_tissue t ON t.smts = a.smts AND (t.smtsd = a.smtsd OR coalesce(a.smtsd, '') = '')
    GROUP BY ALL
)"""

REPAIRED_TISSUES_CTE = """
repaired_tissues AS (
    SELECT DISTINCT
        CASE a.smtsd
            WHEN 'Stomach' THEN 'Stomach'
            WHEN 'Esophagus - Mucosa' THEN 'Esophagus'
            WHEN 'Skin - Sun Exposed (Lower leg)' THEN 'Skin'
            ELSE coalesce(a.smts, '')
        END AS smts,
        coalesce(a.smtsd, '') AS smtsd
    FROM sample_attributes a
)"""

LOCATABLE_GENES_CTE = f"""
locatable_genes AS (
    SELECT ensembl_gene_id AS ensembl_id, hgnc_symbol AS gene_symbol, try_cast(chromosome_name AS INT) AS chromosome,
        start_position AS start_pos, end_position AS end_pos, gene_biotype
    FROM gene_annotation
    WHERE hgnc_symbol <> '' AND chromosome_name IN {AUTOSOMES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ensembl_id, gene_symbol ORDER BY chromosome, start_pos, end_pos, gene_biotype
    )
)"""

PARSED_QTLS_CTE = """
parsed_qtls AS (
    SELECT file_name, snp_id, string_split(ensembl_id, '.')[1] AS ensembl_id,
        CASE WHEN reject_reason IS NULL THEN tokens[1]::INT END AS chromosome,
        CASE WHEN reject_reason IS NULL THEN tokens[-4]::BIGINT END AS build_37_pos,
        CASE WHEN reject_reason IS NULL THEN tokens[-3] END AS a1,
        CASE WHEN reject_reason IS NULL THEN tokens[-2] END AS a2,
        beta, tstat, if(isnan(pvalue), NULL, pvalue) AS pvalue, reject_reason
    FROM (
        SELECT *, string_split(snp_id, '_') AS tokens,
            CASE
                WHEN snp_id IS NULL OR len(tokens) < 5 THEN 'too_few_tokens'
                WHEN NOT regexp_full_match(tokens[1], '[0-9]{1,2}') THEN 'bad_chromosome'
                WHEN NOT regexp_full_match(tokens[-4], '[0-9]{1,18}') THEN 'bad_position'
            END AS reject_reason
        FROM qtl_raw
    )
)"""

FILE_MATCHES_CTE = """
file_matches AS (
    SELECT file_name, file_key, count(tissue_id)::INT AS n_matches, min(tissue_id) AS tissue_id
    FROM (
        SELECT DISTINCT file_name, left(replace(left(file_name, -23), '_', ' '), 16) AS file_key
        FROM qtl_raw WHERE contains(file_name, 'eQTLs.txt')
    )
    LEFT JOIN dim_tissue ON contains(replace(left(smtsd, 18), ' - ', ' '), file_key)
    GROUP BY ALL
)"""

UPLOADS_CTE = f"""
layouts AS (
    SELECT file_name, coalesce([mark FOR mark IN [chr(9), ',', ';'] IF contains(line, mark)][1], ' ') AS delimiter,
        string_split(line, delimiter) AS names, string_split(upper(line), delimiter) AS upper_names,
        [list_position(upper_names, name) FOR name IN ['CHR', 'POS', 'P']] AS places,
        [name FOR name IN ['CHR', 'POS', 'P'] IF NOT list_contains(upper_names, name)] AS missing_columns
    FROM inbox_lines WHERE folder = 'gwas' AND line_no = 1
),
judged AS (
    SELECT *, string_split(line, delimiter) AS fields, regexp_replace(fields[places[1]], '^chr', '') AS chromosome,
        fields[places[2]] AS pos, fields[places[3]] AS p,
        CASE
            WHEN len(missing_columns) > 0 THEN 'header'
            WHEN len(fields) <> len(names) THEN 'fields'
            WHEN chromosome = '' THEN 'CHR'
            WHEN NOT regexp_full_match(pos, '[0-9]{{1,18}}') THEN 'POS'
            WHEN NOT (regexp_full_match(p, {NUMBER_PATTERN}) AND try_cast(p AS DOUBLE) BETWEEN 0 AND 1) THEN 'P'
            ELSE 'valid'
        END AS verdict
    FROM inbox_lines JOIN layouts USING (file_name) WHERE folder = 'gwas' AND line_no > 1
)"""

# Expects a `levels` relation with the grouping columns `subject` and `tissue` and the value column `rpkm`.
BOXPLOT_STATS_CTE = """
boxes AS (
    SELECT subject, tissue, count(*) AS n, q1, median, q3,
        min(rpkm) FILTER (inside) AS whisker_low, max(rpkm) FILTER (inside) AS whisker_high,
        coalesce(list(rpkm ORDER BY rpkm) FILTER (NOT inside), []) AS outliers
    FROM (
        SELECT *, quantile_cont(rpkm, 0.25) OVER box AS q1, quantile_cont(rpkm, 0.5) OVER box AS median,
            quantile_cont(rpkm, 0.75) OVER box AS q3,
            rpkm BETWEEN q1 - (1.5 * (q3 - q1) + 1e-9) AND q3 + (1.5 * (q3 - q1) + 1e-9) AS inside
        FROM levels
        WINDOW box AS (PARTITION BY subject, tissue)
    )
    GROUP BY subject, tissue, q1, median, q3
)"""

# Aggregate expression that expects a column named `value`.
KDE_BANDWIDTH_EXPR = """
    0.9 * pow(count(*), -0.2) * CASE
        WHEN min(value) = max(value) THEN coalesce(nullif(abs(min(value)), 0), 1)
        WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) < 1e-13 THEN stddev_samp(value)
        ELSE least(stddev_samp(value), (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.34)
    END"""

# Expects a `links` relation of distinct (`member`, `connector`) pairs. Requires WITH RECURSIVE.
CONNECTED_COMPONENTS_CTE = """
neighbours AS (SELECT DISTINCT a.member AS a, b.member AS b FROM links a JOIN links b USING (connector)),
reachable AS (
    SELECT member, member AS other FROM links
    UNION
    SELECT member, b FROM reachable JOIN neighbours ON a = other
),
components AS (SELECT member, min(other) AS component FROM reachable GROUP BY member),
linked_groups AS (
    SELECT member, component, n_members, n_connectors
    FROM components
    JOIN (
        SELECT component, count(DISTINCT member) AS n_members, count(DISTINCT connector) AS n_connectors
        FROM components JOIN links USING (member) GROUP BY component
    ) USING (component)
)"""
