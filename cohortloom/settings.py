"""Study parameters, validated on construction."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from math import inf

from cohortloom.errors import SettingsError

SEVERE = "SEVERE"
PHENOTYPES = (
    "INFLUENZA",
    "GROUP_A_STREPTOCOCCAL_INFECTION",
    "PANCREATITIS",
    "PNEUMONIA",
)
AUTOSOMES = tuple(str(number) for number in range(1, 23))

_RESERVED_NAMES = {SEVERE, "FID", "IID", "AGE", "SEX_AT_BIRTH", "SUPERPOPULATION"}
_MAX_DAYS = 36_500


@dataclass(frozen=True)
class CaseRule:
    """The case definition and the reference date for computing ages.

    A record of one of ``phenotypes`` qualifies as a case if its gap to a severe event, floored to
    whole days, is less than ``days`` in absolute value. ``days=0`` therefore yields no cases.
    """

    days: int = 7
    as_of: date = field(default_factory=date.today)
    phenotypes: tuple[str, ...] = PHENOTYPES

    def __post_init__(self) -> None:
        if type(self.days) is not int:
            raise SettingsError(f"days must be a whole number, not {self.days!r}")
        _validate_range("days", self.days, _MAX_DAYS)
        if not isinstance(self.as_of, date):
            raise SettingsError(f"as_of must be a date, not {self.as_of!r}")
        _validate_names("phenotypes", self.phenotypes)
        if not self.phenotypes:
            raise SettingsError("phenotypes must name at least one concept set")
        if reserved := _RESERVED_NAMES & {name.upper() for name in self.phenotypes}:
            raise SettingsError(f"phenotypes cannot be named {sorted(reserved)}")


@dataclass(frozen=True)
class QcThresholds:
    """QC thresholds for array variants; a value equal to a threshold passes."""

    max_missing: float = 0.02
    min_maf: float = 0.01
    min_hwe_p: float = 1e-30

    def __post_init__(self) -> None:
        _validate_range("max_missing", self.max_missing, 1)
        _validate_range("min_maf", self.min_maf, 0.5)
        _validate_range("min_hwe_p", self.min_hwe_p, 1)


@dataclass(frozen=True)
class SampleLimits:
    """Sample QC thresholds: maximum passing rates and the minimum kinship for a duplicate."""

    max_missing: float = 0.1
    max_discordance: float = 0.1
    duplicate_kinship: float = 0.354

    def __post_init__(self) -> None:
        _validate_range("max_missing", self.max_missing, 1)
        _validate_range("max_discordance", self.max_discordance, 1)
        _validate_range("duplicate_kinship", self.duplicate_kinship, 0.5)


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings that control how the association analysis uses the covariate table.

    A covariate named ``A_x_B`` is the product of the columns ``A`` and ``B``. Groups in
    ``excluded_groups`` are analysed separately but excluded from pooled and combined results.
    """

    phenotype: str = "INFLUENZA"
    covariates: tuple[str, ...] = (
        "AGE",
        "SEX_AT_BIRTH",
        "AGE_x_AGE",
        "AGE_x_SEX_AT_BIRTH",
    )
    group_by: str = "SUPERPOPULATION"
    excluded_groups: tuple[str, ...] = ("MID",)
    min_maf: float = 0.005
    n_components: int = 20
    loco_pca: bool = True
    fine_mapping: bool = False
    split_categorical: bool = False
    software: str = "plink2"

    def __post_init__(self) -> None:
        _validate_names("covariates", self.covariates)
        _validate_names(
            "analysis columns", (self.phenotype, self.group_by, *self.covariates)
        )
        _validate_range("min_maf", self.min_maf, 0.5)
        if type(self.n_components) is not int or self.n_components < 1:
            raise SettingsError(
                f"n_components must be at least 1, not {self.n_components!r}"
            )


def sort_chromosomes(chromosomes: Iterable[str]) -> list[str]:
    """Sort numbered chromosomes numerically, followed by the rest in lexicographic order."""
    return sorted(
        chromosomes, key=lambda name: (int(name) if name.isdecimal() else inf, name)
    )


def _validate_range(name: str, value: float, max_value: float) -> None:
    if type(value) not in (int, float) or not 0 <= value <= max_value:
        raise SettingsError(
            f"{name} must be a number from 0 to {max_value}, not {value!r}"
        )


def _validate_names(label: str, names: tuple[str, ...]) -> None:
    """Check that names are distinct identifiers, as they are used as columns and in expressions."""
    if isinstance(names, str):
        raise SettingsError(f"{label} must be a list of names, not {names!r}")
    for name in names:
        if not isinstance(name, str) or not re.fullmatch(
            r"[A-Za-z][A-Za-z0-9_]*", name
        ):
            raise SettingsError(f"{label}: {name!r} is not a plain column name")
    if len({name.upper() for name in names}) < len(names):
        raise SettingsError(f"{label}: a name is given twice in {list(names)}")
