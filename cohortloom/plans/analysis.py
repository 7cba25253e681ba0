"""The association analysis of a study, from its design tables to combined summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators import association, burden, genetic_models, loci, phenome
from cohortloom.operators.array_qc import filter_array
from cohortloom.operators.broadcasting import broadcast_if_small
from cohortloom.operators.components import (
    NO_CHROMOSOME_LEFT_OUT,
    compute_principal_components,
)
from cohortloom.operators.design import filter_pooled_groups
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.wgs_qc import filter_wgs
from cohortloom.session import (
    checkpoint,
    get_cpu_bound_partitions,
    run_concurrently,
    materialize_to_parquet,
)
from cohortloom.settings import AUTOSOMES
from cohortloom.sources.parquet import write_table
from cohortloom.study import Study

_BASES_PER_FILE = 25_000_000
_SAMPLE_BYTES = 128


def write_analysis(study: Study, folder: str) -> None:
    """Run the configured analysis and write each step's result under ``folder``."""
    write_design_tables(study, f"{folder}/design")
    effects = write_group_effects(study, f"{folder}/effects", use_components=True)
    write_meta_analysis(study, effects, f"{folder}/combined_effects")
    tests = write_table(trend_tests(study), f"{folder}/trend_tests")
    clumped = write_table(loci.clump(tests, study.filtered_wgs), f"{folder}/clumps")
    if study.analysis.fine_mapping:
        write_table(
            loci.credible_sets(loci.get_tests_near_leads(tests, clumped)),
            f"{folder}/credible_sets",
        )


def write_design_tables(study: Study, folder: str) -> DataFrame:
    """Write the phenotype, covariates and interaction terms, partitioned by group."""
    return write_table(
        study.design, folder, group=_encode_folder_name(study.analysis.group_by)
    )


def select_pooled_cohort(study: Study) -> DataFrame:
    """Return the sequenced cohort of the pooled groups as a sample selection with phenotypes."""
    sequenced = study.sequenced
    phenotypes = study.rule.phenotypes
    samples = sequenced.with_phenotypes(
        filter_pooled_groups(sequenced.groups, study.analysis)
    )
    return samples.selectExpr(
        "person_id AS iid", "superpopulation AS group", *phenotypes
    )


def trend_tests(study: Study) -> DataFrame:
    """Test the filtered WGS variants against every phenotype in the pooled groups."""
    genotypes = filter_wgs(study.wgs(select_pooled_cohort(study)))
    return association.trend_tests(
        genotypes, study.rule.phenotypes, study.analysis.min_maf
    )


def run_burden_tests(study: Study) -> DataFrame:
    """Run per-region burden tests on the variants that are too rare for ``trend_tests``."""
    samples = select_pooled_cohort(study)
    phenotypes = study.rule.phenotypes
    return burden.burden_tests(
        study.filtered_wgs, samples, phenotypes, study.analysis.min_maf
    )


def clumps(study: Study, rule: loci.ClumpRule = loci.ClumpRule()) -> DataFrame:
    """Clump the associated variants from ``trend_tests`` around lead variants."""
    tests, genotypes = run_concurrently(
        study.spark, lambda: trend_tests(study), lambda: study.filtered_wgs
    )
    return loci.clump(tests, genotypes, rule)


def credible_sets(study: Study) -> DataFrame:
    """Fine-map each locus using all tested variants near its lead variant."""
    tests, genotypes = run_concurrently(
        study.spark,
        lambda: materialize_to_parquet(trend_tests(study), "trend-tests"),
        lambda: study.filtered_wgs,
    )
    return loci.credible_sets(
        loci.get_tests_near_leads(tests, loci.clump(tests, genotypes))
    )


def run_lead_phenome_scan(study: Study) -> DataFrame:
    """Test every lead variant against every condition concept in the pooled groups."""
    pooled, cohort = run_concurrently(
        study.spark,
        lambda: filter_wgs(study.wgs(select_pooled_cohort(study))),
        lambda: study.filtered_wgs,
    )
    tests = association.trend_tests(
        pooled, study.rule.phenotypes, study.analysis.min_maf
    )
    leads = broadcast_if_small(
        loci.clump(tests, cohort).where("is_lead").select("variant_no")
    )
    lead_genotypes = pooled.transform(
        lambda variants: variants.join(leads, "variant_no", "left_semi")
    )
    return phenome.run_phenome_scan(
        lead_genotypes, study.conditions, study.tables["concept_hierarchy"]
    )


def compute_group_components(study: Study) -> DataFrame:
    """Compute principal components per ancestry group, leave-one-chromosome-out if configured.

    Variants are filtered over the whole cohort, as in the published array, and not per group.
    """
    cohort, by_group = run_concurrently(
        study.spark,
        lambda: study.filtered_array,
        lambda: study.array(study.on_array.group_ids),
    )
    loco_chromosomes = (
        AUTOSOMES if study.analysis.loco_pca else (NO_CHROMOSOME_LEFT_OUT,)
    )
    return compute_principal_components(
        cohort.at(by_group.axis), study.analysis.n_components, loco_chromosomes
    )


def estimate_group_effects(study: Study, use_components: bool = False) -> DataFrame:
    """Estimate each filtered WGS variant's adjusted effect on the configured phenotype, per group.

    With ``use_components``, sequenced samples that are not on the array are excluded because they
    have no principal components. ``n_without_components`` counts these samples per group.
    """
    analysis = study.analysis
    samples = association.regression_samples(study.sequenced.design, analysis)
    if not use_components:
        return association.logistic_scan(
            _load_regression_genotypes(study, samples, _SAMPLE_BYTES), analysis
        )

    samples, components = run_concurrently(
        study.spark,
        lambda: checkpoint(samples),
        lambda: compute_group_components(study),
    )
    row_bytes = _SAMPLE_BYTES + 8 * len(AUTOSOMES) * analysis.n_components
    genotypes = _load_regression_genotypes(
        study, association.with_components(samples, components), row_bytes
    )
    excluded_counts = (
        samples.join(components, ["iid", "group"], "left_anti").groupBy("group").count()
    )
    excluded_counts = broadcast_if_small(
        excluded_counts.toDF("superpopulation", "n_without_components")
    )
    effects = association.logistic_scan(genotypes, analysis, use_components=True)
    return effects.join(excluded_counts, "superpopulation", "left").fillna(
        {"n_without_components": 0}
    )


def _load_regression_genotypes(
    study: Study, samples: DataFrame, row_bytes: int
) -> Genotypes:
    axis = study.wgs(samples, row_bytes).axis
    return filter_wgs(Genotypes(study.tables.in_short_splits("wgs_variants"), axis))


def write_group_effects(
    study: Study, folder: str, use_components: bool = False
) -> DataFrame:
    """Write ``estimate_group_effects`` summary statistics, partitioned by group and chromosome.

    Rows are repartitioned by region first, or every task would write a small file to every folder.
    """
    partition_keys = ["superpopulation", "chr", F.expr(f"pos DIV {_BASES_PER_FILE}")]
    n_partitions = get_cpu_bound_partitions(study.spark)
    effects = estimate_group_effects(study, use_components).repartition(
        n_partitions, *partition_keys
    )
    return write_table(
        effects, folder, group=_encode_folder_name("superpopulation"), shard="chr"
    )


def write_meta_analysis(
    study: Study, group_effects: DataFrame, folder: str
) -> DataFrame:
    """Write the meta-analysis of per-group effects."""
    return write_table(association.meta_analyse(group_effects, study.analysis), folder)


def score_cohort(study: Study, folder: str) -> DataFrame:
    """Write polygenic weights fitted on the filtered array, and return each sample's score."""
    outcomes = study.on_array.participants.selectExpr(
        "person_id AS iid", f"{study.analysis.phenotype} AS outcome"
    )
    genotypes = filter_array(
        study.array(genetic_models.with_folds(outcomes)), study.limits
    )
    weights = write_table(genetic_models.fit_variant_weights(genotypes), folder)
    return genetic_models.compute_polygenic_scores(genotypes, weights)


def _encode_folder_name(group_column: str) -> str:
    """Return a SQL expression that URL-encodes a group name for use as a folder name.

    Group names come from source data and may have any characters and any length. Long names are
    truncated and suffixed with a hash of the full name to avoid collisions.
    """
    encoded = f"url_encode(string({group_column}))"
    return f"IF(length({encoded}) > 80, concat(left({encoded}, 48), '-', md5({encoded})), {encoded})"
