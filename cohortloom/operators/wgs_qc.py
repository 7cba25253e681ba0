"""Quality control of sequenced variants: keep biallelic SNVs and assign position-based ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.expressions import IS_AUTOSOME, named, sql_string_list
from cohortloom.operators.genotypes import Genotypes
from cohortloom.settings import AUTOSOMES

SNV_COLUMNS = ("variant_no", "chr", "pos", "variant_id", "ref_allele", "alt_allele")
SHEET_COLUMNS = ("fid", "iid", "sex")

_ALT = "get(alt_alleles, 0)"
_IS_SINGLE_BASE = f"(length(ref_allele) = 1 AND length({_ALT}) = 1)"
_SUBSTITUTION = f"translate(concat(ref_allele, {_ALT}), 'acgt', 'ACGT')"

IS_SNV = f"size(alt_alleles) = 1 AND {_IS_SINGLE_BASE}"
IS_TRANSITION = f"{_SUBSTITUTION} IN ('AG', 'GA', 'CT', 'TC')"
IS_TRANSVERSION = f"{_SUBSTITUTION} IN ('AC', 'CA', 'AT', 'TA', 'GC', 'CG', 'GT', 'TG')"


def select_biallelic_snvs(
    variants: DataFrame, chromosomes: Sequence[str] = AUTOSOMES
) -> DataFrame:
    """Select biallelic SNVs, add ``alt_allele`` and set ``variant_id`` to chr:pos:ref:alt."""
    return variants.where(
        f"chr IN ({sql_string_list(chromosomes)}) AND {IS_SNV}"
    ).selectExpr(
        "* EXCEPT (variant_id)",
        f"{_ALT} AS alt_allele",
        f"concat_ws(':', chr, pos, ref_allele, {_ALT}) AS variant_id",
    )


def filter_wgs(
    genotypes: Genotypes, chromosomes: Sequence[str] = AUTOSOMES
) -> Genotypes:
    """Apply ``select_biallelic_snvs``; sequencing data has no frequency or missingness filter."""
    return genotypes.transform(
        lambda variants: select_biallelic_snvs(variants, chromosomes)
    )


def build_filter_report(variants: DataFrame) -> DataFrame:
    """Count variants and positions per chromosome, by drop reason or, if kept, substitution type."""
    outcome = f"""CASE WHEN NOT {IS_AUTOSOME} THEN 'other_chromosome'
                       WHEN size(alt_alleles) = 0 THEN 'no_alternate'
                       WHEN size(alt_alleles) > 1 THEN 'multiallelic'
                       WHEN NOT {_IS_SINGLE_BASE} THEN 'not_single_base'
                       WHEN {IS_TRANSITION} THEN 'transition'
                       WHEN {IS_TRANSVERSION} THEN 'transversion'
                       ELSE 'other_code' END"""
    return (
        variants.select(
            "chr", *named(outcome=outcome, kept=f"{IS_AUTOSOME} AND {IS_SNV}"), "pos"
        )
        .groupBy("chr", "outcome", "kept")
        .agg(*named(n_variants="count(*)", n_positions="count(DISTINCT pos)"))
    )
