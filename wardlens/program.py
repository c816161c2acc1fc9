"""The rules and benchmarks of the Hospital Readmissions Reduction Program (HRRP)."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.labels import map_values


@dataclass(frozen=True)
class Category:
    """A condition or procedure whose readmissions the program measures."""

    name: str
    national_rate: float
    readmission_cost: float
    snomed_codes: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < self.national_rate <= 1:
            raise ValueError(
                f"the national rate of {self.name} must be a fraction above 0"
            )
        if not self.readmission_cost >= 0:
            raise ValueError(
                f"the readmission cost of {self.name} must not be negative"
            )

    @property
    def slug(self) -> str:
        """The lowercase category name used in column names."""
        return self.name.lower()


# The six categories: FY 2025 national 30-day rate, dollars per readmission, SNOMED codes.
CATEGORIES = (
    Category("AMI", 0.155, 14_800, ("22298006", "401303003", "401314000", "399211009")),
    Category("HF", 0.215, 13_500, ("88805009", "84114007")),
    Category("Pneumonia", 0.160, 12_200, ("233604007", "10509002")),
    Category("COPD", 0.195, 11_800, ("185086009", "13645005")),
    Category("CABG", 0.125, 25_000, ("399261000",)),
    Category("THA_TKA", 0.045, 16_500, ("239873007", "239872002")),
)


@dataclass(frozen=True)
class Program:
    """HRRP rules for one year. Methods that return a Column require an ``hrrp_category`` column.

    Attributes:
        washout_days: A stay counts as a new index admission only if more than this many whole
            days have passed since the previous discharge.
        return_days: The readmission window, in days after discharge.
        penalty_cap: The maximum fraction of revenue that can be withheld.
        rate_cap: The maximum readmission rate that the calculator accepts for a category.
        mid_size_revenue: The baseline revenue at which observed discharge counts are not scaled.
    """

    categories: tuple[Category, ...] = CATEGORIES
    washout_days: int = 90
    return_days: int = 30
    penalty_cap: float = 0.03
    rate_cap: float = 0.5
    mid_size_revenue: float = 85_000_000.0

    @property
    def names(self) -> list[str]:
        """The category names."""
        return [category.name for category in self.categories]

    def with_benchmarks(
        self,
        national_rates: Mapping[str, float] | None = None,
        costs: Mapping[str, float] | None = None,
    ) -> "Program":
        """Return a copy with the given national rates or costs overridden, e.g. for the annual update."""
        national_rates, costs = national_rates or {}, costs or {}
        if unknown_categories := sorted({*national_rates, *costs} - set(self.names)):
            raise ValueError(f"unknown categories: {', '.join(unknown_categories)}")
        updated_categories = tuple(
            replace(
                category,
                national_rate=national_rates.get(category.name, category.national_rate),
                readmission_cost=costs.get(category.name, category.readmission_cost),
            )
            for category in self.categories
        )
        return replace(self, categories=updated_categories)

    def national_rate(self) -> Column:
        """Return the national readmission rate for each row's category."""
        rates = {category.name: category.national_rate for category in self.categories}
        return map_values("hrrp_category", rates).cast("double")

    def readmission_cost(self) -> Column:
        """Return the cost per readmission for each row's category."""
        costs = {
            category.name: category.readmission_cost for category in self.categories
        }
        return map_values("hrrp_category", costs).cast("double")

    def expected_readmissions(self) -> Column:
        """Return ``index_admissions`` times the national rate, as a decimal so ties compare equal."""
        return F.col("index_admissions") * self.national_rate().cast("decimal(7,6)")


HRRP = Program()
