"""Job settings, with defaults and validation.

Each class validates its values on construction, so a misconfigured job fails before reading or writing any data.
"""

import hashlib
import json
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any

from cutline.keys import MECHANISMS, RULES, SHOCK_MODES, SHOCK_TARGETS

DEFAULT_SEED = 7
EQUAL_WEIGHT = 0.5
TEMPERATURE = 0.03
SHOCK_SIZES = (2.0, 5.0, 10.0)
STUDY_STAGES = (
    "raw_file_audit",
    "season_features",
    "weekly_panel",
    "fan_share_inference",
    "fan_share_uncertainty",
    "rule_comparison_by_season",
    "attribute_effects",
    "rule_design_evaluation",
)
APPENDIX_STAGES = (
    "exit_logistic_cv",
    "exit_perceptron_cv",
    "inference_sweep",
    "rule_comparison_sweep",
    "fan_index_ridge_cv",
    "refit_count_sweep",
    "rule_design_sweep",
)


def require_grid(label: str, values: Collection) -> None:
    if not values or len(set(values)) < len(values):
        raise ValueError(
            f"{label} needs at least one value and no value twice, got {list(values)}"
        )


def require_known(
    label: str, values: Collection[str], allowed: Collection[str]
) -> None:
    require_grid(label, values)
    if unknown := [value for value in values if value not in allowed]:
        raise ValueError(
            f"unknown {label} {', '.join(map(repr, unknown))}; choose from {', '.join(allowed)}"
        )


def require_positive(label: str, *values: float) -> None:
    require_grid(label, values)
    if not all(0 < value < float("inf") for value in values):
        raise ValueError(f"{label} must be positive, got {list(values)}")


def require_at_least(label: str, minimum: float, *values: float) -> None:
    require_grid(label, values)
    if not all(minimum <= value < float("inf") for value in values):
        raise ValueError(f"{label} must be at least {minimum}, got {list(values)}")


def require_weight(*alphas: float) -> None:
    require_grid("alpha", alphas)
    if not all(0 < alpha < 1 for alpha in alphas):
        raise ValueError(
            f"the judges' weight alpha must lie strictly between 0 and 1, got {list(alphas)}"
        )


@dataclass(frozen=True)
class InferenceSettings:
    """Share inference settings.

    `alpha` is the judges' weight. A lower temperature `tau` makes the contestant with the worst combined score more
    likely to be eliminated.
    """

    alpha: float = EQUAL_WEIGHT
    tau: float = TEMPERATURE
    prior_draws: int = 2000
    resamples: int = 500
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_weight(self.alpha)
        require_positive("tau", self.tau)
        require_positive("prior_draws", self.prior_draws)
        require_positive("resamples", self.resamples)


@dataclass(frozen=True)
class ComparisonSettings:
    """Rule comparison settings: which mechanism's estimates to use and whether withdrawals are exits to predict."""

    alpha: float = EQUAL_WEIGHT
    mechanism: str = "percent"
    count_withdraw_as_exit: bool = True

    def __post_init__(self) -> None:
        require_weight(self.alpha)
        require_known("mechanism", [self.mechanism], MECHANISMS)


@dataclass(frozen=True)
class EffectSettings:
    """Attribute effect settings: which mechanism's estimates to use and how many noisy refits propagate uncertainty."""

    mechanism: str = "percent"
    n_refits: int = 15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_known("mechanism", [self.mechanism], MECHANISMS)
        require_positive("n_refits", self.n_refits)


@dataclass(frozen=True)
class Shock:
    """A boost to one contestant's vote share, defined by its mode, size and target.

    The target is the `lowest` scoring contestant, a `named` contestant, or a seeded random pick from the `bottom_k`.
    """

    mode: str
    size: float
    target: str = "lowest"
    name: str | None = None
    bottom_k: int = 3
    add_step: float = 0.02
    move_step: float = 0.25

    def __post_init__(self) -> None:
        require_known("shock mode", [self.mode], SHOCK_MODES)
        require_known("shock target", [self.target], SHOCK_TARGETS)
        require_at_least("shock size", 1, self.size)
        require_positive("bottom_k", self.bottom_k)
        require_at_least("add_step", 0, self.add_step)
        require_at_least("move_step", 0, self.move_step)
        if self.target == "named" and self.name is None:
            raise ValueError("a shock on a named contestant needs the name")

    @property
    def factor(self) -> float:
        """The multiplier applied to the target's share."""
        return float(self.size) if self.mode == "multiply" else 1.0

    @property
    def bonus(self) -> float:
        """The amount added to the target's share."""
        return self.add_step * (self.size - 1.0) if self.mode == "add" else 0.0

    @property
    def moved(self) -> float:
        """The fraction of each other contestant's share that is redistributed to the target."""
        return (
            min(self.move_step * (self.size - 1.0), 0.95)
            if self.mode == "redistribute"
            else 0.0
        )


@dataclass(frozen=True)
class DesignSettings:
    """Rule evaluation settings: the scenario grid and the number of share samples per scenario."""

    mechanism: str = "percent"
    rules: tuple[str, ...] = RULES
    seasons: tuple[int, ...] | None = None
    alphas: tuple[float, ...] = (EQUAL_WEIGHT,)
    sigma_scales: tuple[float, ...] = (1.0,)
    outlier_mults: tuple[float, ...] = SHOCK_SIZES
    n_sims: int = 50
    bootstrap_resamples: int = 200
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_known("mechanism", [self.mechanism], MECHANISMS)
        require_known("rule", self.rules, RULES)
        require_weight(*self.alphas)
        require_at_least("sigma_scales", 0, *self.sigma_scales)
        require_at_least("outlier_mults", 1, *self.outlier_mults)
        require_positive("n_sims", self.n_sims)
        require_positive("bootstrap_resamples", self.bootstrap_resamples)


@dataclass(frozen=True)
class InferenceGrid:
    alphas: tuple[float, ...] = (0.3, 0.5, 0.7)
    taus: tuple[float, ...] = (0.02, 0.03, 0.05)
    prior_draws: tuple[int, ...] = (1000, 2000)

    def __post_init__(self) -> None:
        require_weight(*self.alphas)
        require_positive("taus", *self.taus)
        require_positive("prior_draws", *self.prior_draws)


@dataclass(frozen=True)
class ComparisonGrid:
    mechanisms: tuple[str, ...] = MECHANISMS
    count_withdraw_as_exit: tuple[bool, ...] = (True, False)

    def __post_init__(self) -> None:
        require_known("mechanism", self.mechanisms, MECHANISMS)
        require_grid("count_withdraw_as_exit", self.count_withdraw_as_exit)


@dataclass(frozen=True)
class RefitGrid:
    n_refits: tuple[int, ...] = (10, 15, 30, 50)

    def __post_init__(self) -> None:
        require_positive("n_refits", *self.n_refits)


@dataclass(frozen=True)
class DesignGrid:
    """Parameter grid for selecting subsets of the trial log. `alphas` and `rules` default to all logged values."""

    n_sims: tuple[int, ...] = (10, 20, 50)
    shock_sets: tuple[tuple[float, ...], ...] = ((2.0,), (2.0, 5.0), SHOCK_SIZES)
    sigma_scale: float = 1.0
    alphas: tuple[float, ...] | None = None
    rules: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        require_positive("n_sims", *self.n_sims)
        require_grid("shock_sets", [tuple(sizes) for sizes in self.shock_sets])
        for sizes in self.shock_sets:
            require_at_least("shock size", 1, *sizes)
        if self.alphas is not None:
            require_weight(*self.alphas)
        if self.rules is not None:
            require_known("rule", self.rules, RULES)


@dataclass(frozen=True)
class ModelSettings:
    """Cross-validated model settings.

    A missing partner or industry is either treated as its `own` category or imputed with the `most_frequent` value.
    """

    missing_category: str = "own"

    def __post_init__(self) -> None:
        require_known(
            "treatment of missing categories",
            [self.missing_category],
            ("own", "most_frequent"),
        )

    @property
    def fills_categories(self) -> bool:
        return self.missing_category == "most_frequent"


@dataclass(frozen=True)
class StudyStages:
    """The main study stages to run. Outputs of skipped stages are reused from a previous run.

    `export_csv` also exports each table of the selected stages as sorted CSV, at the cost of one sort per table.
    """

    stages: tuple[str, ...] = STUDY_STAGES
    export_csv: bool = False

    def __post_init__(self) -> None:
        require_known("study stage", self.stages, STUDY_STAGES)


@dataclass(frozen=True)
class AppendixSettings:
    """Appendix settings: the stages to run, the random seed, and whether to use `published` or `inferred` shares."""

    stages: tuple[str, ...] = APPENDIX_STAGES
    seed: int = DEFAULT_SEED
    shares: str = "published"

    def __post_init__(self) -> None:
        require_known("appendix stage", self.stages, APPENDIX_STAGES)
        require_known("source of shares", [self.shares], ("published", "inferred"))


@dataclass(frozen=True)
class SignalSettings:
    """Popularity signal settings: the season range, date window size and source coverage."""

    first_season: int | None = None
    last_season: int | None = None
    buffer_days: int = 7
    run_date: date = date(2026, 1, 1)
    coverage_start: date = date(2015, 7, 1)
    geo: str = "US"
    show_name: str = "Twirlhouse Cup"

    def __post_init__(self) -> None:
        require_at_least("buffer_days", 0, self.buffer_days)
        if self.first_season is not None and self.last_season is not None:
            require_at_least("last_season", self.first_season, self.last_season)


@dataclass(frozen=True)
class StudySettings:
    """Top-level configuration. Each field maps to a table in the TOML config file."""

    study: StudyStages = StudyStages()
    inference: InferenceSettings = InferenceSettings()
    comparison: ComparisonSettings = ComparisonSettings()
    effects: EffectSettings = EffectSettings()
    design: DesignSettings = DesignSettings()
    models: ModelSettings = ModelSettings()
    appendix: AppendixSettings = AppendixSettings()
    inference_grid: InferenceGrid = InferenceGrid()
    comparison_grid: ComparisonGrid = ComparisonGrid()
    refit_grid: RefitGrid = RefitGrid()
    design_grid: DesignGrid = DesignGrid()
    signals: SignalSettings = SignalSettings()


def fingerprint(settings: object) -> str:
    """Return a short, deterministic hash of the settings."""
    return hashlib.sha256(
        json.dumps(vars(settings), sort_keys=True, default=str).encode()
    ).hexdigest()[:12]


def load_settings(
    config_file: str | None = None, **overrides: Mapping[str, Any]
) -> StudySettings:
    """Load settings in increasing precedence: defaults, the TOML file, then overrides like `inference={"tau": 0.05}`."""
    file_settings = {}
    if config_file is not None:
        with open(config_file, "rb") as file:
            file_settings = tomllib.load(file)
    section_classes = {field.name: field.type for field in fields(StudySettings)}
    if provided_sections := {*file_settings, *overrides}:
        require_known("settings section", sorted(provided_sections), section_classes)
    return StudySettings(
        **{
            name: section_cls(
                **{**file_settings.get(name, {}), **overrides.get(name, {})}
            )
            for name, section_cls in section_classes.items()
        }
    )
