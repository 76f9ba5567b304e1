"""User-configurable run settings, grouped by pipeline stage."""

from dataclasses import dataclass
from datetime import date

from permitscape import city

SWEEP_K_VALUES = range(2, 9)


@dataclass(frozen=True)
class ExtractSettings:
    """Filters and row limits for ingesting source records. ``None`` means no limit."""

    filed_since: date = date(2015, 1, 1)
    permit_types: tuple[str, ...] = (city.NEW_BUILDING, city.MAJOR_ALTERATION)
    permit_limit: int | None = None
    lot_limit: int | None = None
    station_limit: int | None = None
    sale_limit: int | None = None


@dataclass(frozen=True)
class PrepareSettings:
    """Settings for building the panel from raw records.

    ``as_of_year`` is the reference year for building ages. ``built_after`` filters out lots with
    placeholder years; many vacant lots have year 0, so use -1 to keep them. ``radius_m`` is the
    maximum walkable distance. With ``strict``, a sale with an unknown borough fails the run
    instead of being quarantined.
    """

    as_of_year: int = 2025
    built_after: int = 1800
    radius_m: float = 800.0
    strict: bool = False


@dataclass(frozen=True)
class ExploreSettings:
    """The number of clusters to profile. Choose it from the k sweep's elbow and silhouette scores."""

    clusters: int = 4

    def __post_init__(self) -> None:
        if self.clusters not in SWEEP_K_VALUES:
            raise ValueError(
                f"clusters must be from {SWEEP_K_VALUES[0]} to {SWEEP_K_VALUES[-1]}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the train/test split, cross-validation and tree ensemble sizes.

    ``leaking_features`` are excluded from the leakage-free feature set. The default is the permit
    counts, which cause target leakage because the label is derived from them.
    """

    seed: int = 42
    test_share: float = 0.25
    folds: int = 5
    forest_trees: int = 300
    boosted_trees: int = 300
    leaking_features: tuple[str, ...] = (
        "total_permits",
        "new_buildings",
        "major_alterations",
        "permits_3yr_avg",
    )


@dataclass(frozen=True)
class Settings:
    """Settings for all pipeline stages."""

    extract: ExtractSettings = ExtractSettings()
    prepare: PrepareSettings = PrepareSettings()
    explore: ExploreSettings = ExploreSettings()
    model: ModelSettings = ModelSettings()
