"""A study's input tables, parameters and the DataFrames shared by most jobs."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import cases, cohort, concepts, records
from cohortloom.operators.array_qc import filter_array
from cohortloom.operators.design import build_design_table
from cohortloom.operators.genotypes import Genotypes
from cohortloom.operators.records import ConceptLookup
from cohortloom.operators.samples import SampleAxis
from cohortloom.operators.wgs_qc import filter_wgs
from cohortloom.session import run_concurrently
from cohortloom.settings import AnalysisSettings, CaseRule, QcThresholds
from cohortloom.sources.tables import Tables


@dataclass
class Study:
    """Connects the input tables to the operators, building each DataFrame on first access.

    If ``among`` is set to a sample sheet, person-level DataFrames are restricted to its samples.
    """

    tables: Tables
    rule: CaseRule = field(default_factory=CaseRule)
    limits: QcThresholds = field(default_factory=QcThresholds)
    analysis: AnalysisSettings = field(default_factory=AnalysisSettings)
    among: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def records(self) -> DataFrame:
        """The union of health records from all four domains."""
        return records.union_record_tables(self.tables.__getitem__)

    @cached_property
    def conditions(self) -> DataFrame:
        """Condition records only, with the same schema as ``records``."""
        return records.union_record_tables(self.tables.__getitem__, ["condition"])

    @cached_property
    def members(self) -> DataFrame:
        """The severe and phenotype concept sets, expanded through the hierarchy."""
        concept_sets = concepts.select_study_concept_sets(
            self.tables["concept_sets"], self.rule.phenotypes
        )
        return concepts.expand_concepts(concept_sets, self.tables["concept_hierarchy"])

    @cached_property
    def lookup(self) -> ConceptLookup:
        return records.build_concept_lookup(self.members)

    @cached_property
    def master_lookup(self) -> ConceptLookup:
        return records.build_concept_lookup(self.members, by_master=True)

    @cached_property
    def labelled(self) -> DataFrame:
        """Severe events and phenotype records for all persons, regardless of ``among``."""
        records_df, lookup = run_concurrently(
            self.spark, lambda: self.records, lambda: self.lookup
        )
        return records.label_records(records_df, lookup)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Persons with any severe event, and the phenotypes for which they are cases.

        Records are reduced to a timeline before the sample sheet join, to avoid skew from persons
        with many records.
        """
        return cases.severe_outcomes(
            self._restrict(cases.build_timeline(self.labelled)), self.rule
        )

    @cached_property
    def eligible(self) -> DataFrame:
        return self._restrict(
            cohort.eligible_persons(self.tables["persons"], self.rule.as_of)
        )

    @cached_property
    def ancestry(self) -> DataFrame:
        return self._restrict(
            cohort.ancestry_lines(self.tables["ancestry_predictions"])
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """Eligible persons with an ancestry record, one row per person."""
        return cohort.cohort_persons(self.eligible, self.ancestry)

    @cached_property
    def cohort_ids(self) -> DataFrame:
        """The cohort as a sample selection."""
        return self.cohort.selectExpr("person_id AS iid")

    @cached_property
    def groups(self) -> DataFrame:
        """Distinct (person_id, superpopulation) pairs in the cohort, excluding null groups."""
        known_ancestry = self.ancestry.where("superpopulation IS NOT NULL")
        return cohort.cohort_groups(self.eligible, known_ancestry)

    @cached_property
    def group_ids(self) -> DataFrame:
        """The cohort as a sample selection by ancestry group."""
        return self.groups.selectExpr("person_id AS iid", "superpopulation AS group")

    def with_phenotypes(self, persons: DataFrame) -> DataFrame:
        """Add the phenotype columns to any DataFrame with a ``person_id`` column."""
        return cohort.with_phenotypes(persons, self.outcomes, self.rule.phenotypes)

    @cached_property
    def participants(self) -> DataFrame:
        """The cohort with age, sex and phenotypes, one row per person."""
        return self.with_phenotypes(self.cohort)

    @cached_property
    def covariates(self) -> DataFrame:
        return cohort.build_covariate_table(
            self.eligible, self.ancestry, self.outcomes, self.rule.phenotypes
        )

    @cached_property
    def design(self) -> DataFrame:
        return build_design_table(self.covariates, self.analysis)

    @cached_property
    def on_array(self) -> "Study":
        """The study restricted to array samples, which avoids processing other persons."""
        return replace(self, among=self.tables["array_samples"])

    @cached_property
    def sequenced(self) -> "Study":
        """The study restricted to WGS samples."""
        return replace(self, among=self.tables["wgs_samples"])

    def array(self, selection: DataFrame | None = None) -> Genotypes:
        """Return unfiltered array genotypes for the selected samples (default: all)."""
        axis = SampleAxis(self.tables["array_samples"], selection)
        return Genotypes(self.tables["array_variants"], axis)

    def wgs(self, selection: DataFrame | None = None, row_bytes: int = 64) -> Genotypes:
        """Return unfiltered WGS genotypes for the selected samples (default: all)."""
        axis = SampleAxis(self.tables["wgs_samples"], selection, row_bytes)
        return Genotypes(self.tables["wgs_variants"], axis)

    @cached_property
    def filtered_array(self) -> Genotypes:
        return filter_array(self.array(self.on_array.cohort_ids), self.limits)

    @cached_property
    def filtered_wgs(self) -> Genotypes:
        return filter_wgs(self.wgs(self.sequenced.cohort_ids))

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.among is None:
            return df
        return df.join(self.among.selectExpr("iid AS person_id"), "person_id")
