"""Run configuration. Results depend only on these settings and the input tables, never on the system clock."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Literal, get_args

StockBasis = Literal["day", "line"]
SegmentSource = Literal["plan", "file", "file_demoted"]
RatingScheme = Literal["banded", "frequency"]

# Products offered per visit, by commercial segment: protect, maintain, develop, optimise.
SEGMENT_QUOTAS = {"BLINDAR": 1, "MANTENER": 2, "DESARROLLAR": 3, "OPTIMIZAR": 4}

# Maps legacy brand spellings to their canonical form.
BRAND_ALIASES = {"ZUMVREO": "ZUMBREO"}


def _check_choice(name: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {choices}, not {value!r}")


def _check_positive(**values: float) -> None:
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value!r}")


@dataclass(frozen=True)
class Scope:
    """The part of the sales organisation that a run covers. Without ``routes``, all routes are included."""

    country: str = "MX"
    company: int = 30
    channel: int = 2
    routes: tuple[int, ...] | None = None


@dataclass(frozen=True)
class WeightOverride:
    """Manual category weights that replace all computed weights for the given subtrades.

    ``None`` in ``subtrades`` matches customers whose subtrade is unknown.
    """

    subtrades: tuple[str | None, ...]
    weights: Mapping[str, int]


# The sales team's category priorities for corner shops and for customers with an unknown subtrade.
CORNER_SHOP_WEIGHTS = WeightOverride(
    subtrades=("TIENDITA", None),
    weights={
        "TÓNICO": 1,
        "NÉCTAR": 2,
        "SUERO": 2,
        "REFRESCO": 2,
        "LÁCTEO": 3,
        "AGUA NATURAL": 4,
    },
)


@dataclass(frozen=True)
class Rules:
    """The business rules that turn ranked candidates into an order.

    Attributes:
        route_days: a product must have sold on the customer's route within this many days.
        bought_days: exclude products that the customer bought within this many days.
        suggested_runs: exclude products suggested to the customer in this many most recent runs.
        trend_days: length of each of the two periods whose revenue is compared to compute the trend.
        stock_basis: measure stock against demand per selling ``"day"`` or per positive ``"line"``;
            ``None`` disables the stock rule.
        demand_days: lookback window for measuring demand, in days.
        min_cover_days: stock cover must exceed this many days.
        check_inventory: also require cover in the warehouse's daily inventory.
        check_block_list: exclude the products on the block list.
        weight_override: manual category weights, if any.
        segment_source: read segments from the visit ``"plan"``, from the analyst's ``"file"``, or from
            that file with rows that have no revenue demoted (``"file_demoted"``).
        quotas, other_quota: products per customer by segment, and the default for any other segment.
    """

    route_days: int = 14
    bought_days: int = 14
    suggested_runs: int = 14
    trend_days: int = 30
    stock_basis: StockBasis | None = "day"
    demand_days: int = 12
    min_cover_days: int = 3
    check_inventory: bool = False
    check_block_list: bool = False
    weight_override: WeightOverride | None = None
    segment_source: SegmentSource = "plan"
    quotas: Mapping[str, int] = field(default_factory=SEGMENT_QUOTAS.copy)
    other_quota: int = 5

    def __post_init__(self) -> None:
        _check_choice("stock_basis", self.stock_basis, (*get_args(StockBasis), None))
        _check_choice("segment_source", self.segment_source, get_args(SegmentSource))
        _check_positive(
            quota=min([self.other_quota, *self.quotas.values()]),
            trend_days=self.trend_days,
        )


@dataclass(frozen=True)
class Model:
    """Training parameters for the per-group recommenders.

    Attributes:
        rating: rate a customer-SKU pair by the k-means band of its frequency, or by the raw frequency.
        bands: number of frequency bands, which is also the maximum rating.
        min_route_skus: routes with fewer products share one pooled model.
        block_cells: maximum number of matrix cells per task; larger groups are split across tasks.
            It bounds memory use and does not change the model.
    """

    rating: RatingScheme = "banded"
    bands: int = 5
    factors: int = 10
    iterations: int = 5
    regularisation: float = 0.1
    seed: int = 42
    min_route_skus: int = 10
    block_cells: int = 2_000_000

    def __post_init__(self) -> None:
        _check_choice("rating", self.rating, get_args(RatingScheme))
        _check_positive(
            bands=self.bands,
            factors=self.factors,
            iterations=self.iterations,
            regularisation=self.regularisation,
            block_cells=self.block_cells,
        )


@dataclass(frozen=True)
class Settings:
    """Settings for one run. ``batch_date`` selects the sales extract and defaults to the run date."""

    run_date: date
    batch_date: date | None = None
    time_zone: str = "America/Lima"
    brand_aliases: Mapping[str, str] = field(default_factory=BRAND_ALIASES.copy)
    scope: Scope = field(default_factory=Scope)
    rules: Rules = field(default_factory=Rules)
    model: Model = field(default_factory=Model)

    @property
    def target_date(self) -> date:
        """The visit date that the orders are for: the day after the run date."""
        return self.run_date + timedelta(days=1)

    @property
    def batch(self) -> int:
        """The extract date as a yyyyMMdd integer, the format used in the sales table."""
        return int(f"{self.batch_date or self.run_date:%Y%m%d}")

    def days_ago(self, days: int) -> date:
        return self.run_date - timedelta(days=days)

    def with_scope(self, **changes) -> Settings:
        return replace(self, scope=replace(self.scope, **changes))

    def with_rules(self, **changes) -> Settings:
        return replace(self, rules=replace(self.rules, **changes))

    def with_model(self, **changes) -> Settings:
        return replace(self, model=replace(self.model, **changes))


# Used when a job is called without settings. Scheduled runs pass their own run date.
DEFAULTS = Settings(run_date=date(2024, 5, 16))
