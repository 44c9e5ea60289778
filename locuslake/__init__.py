"""A Spark warehouse of genetic associations and gene expression, with lookups and GWAS comparisons over it."""
