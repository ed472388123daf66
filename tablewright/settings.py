"""Preprocessing settings for a labelled table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace

from tablewright.functions.expressions import require_choice
from tablewright.models.boosted import Boosting
from tablewright.operators.binning import BINNING_METHODS
from tablewright.operators.dates import FEATURES
from tablewright.operators.embedding import EMBEDDING_SIZE, EncoderFactory
from tablewright.operators.impute import STRATEGIES
from tablewright.operators.outliers import IQR_FACTOR
from tablewright.operators.scale import SCALING_METHODS

Names = Sequence[str]
SEARCH_MODELS = ("logistic", "boosted")


@dataclass(frozen=True)
class Settings:
    """Column roles and preprocessing options. Lists of names also accept a comma-separated string.

    Columns
        target: the single class label column. Rows with a missing label are dropped.
        code_target: label-encode the sorted classes from 0. Disable to keep existing integer labels.
        key: row identifier columns, passed through. Splits are exact if the key is unique.
        keep, remove: feature columns to include or exclude. All are included by default.
        sentinel: a number that represents a missing value.
        null_threshold: drop features missing in at least this fraction of rows. None keeps all.
        discrete_threshold: numeric columns with fewer distinct values are treated as discrete.

    Declared roles
        json, radix, mixed, dates, vectors, texts: columns to expand into scalar features.
        mixed_slice: the character range of a mixed code to use as its category.
        date_features: the date parts to extract. strict_dates: fail on unparseable dates.
        date_patterns: the format patterns for each date column, such as ``yyyyMMdd``; see
            ``parse_with_pattern``. Defaults to the common formats supported by ``parse_datetime``.
        pca_components: the number of principal components that replace a vector.
        encoder, embedding_size: text embedding options; see ``EmbedText``.

    Steps
        strategies: numeric imputation strategies. Each produces one variant of the dataset.
        one_hot: categorical columns to one-hot encode. The rest are encoded by their target mean.
        unseen_code: the code for categories not seen in training, such as -1. Defaults to null.
        binned, binning: the columns to discretise and the binning method.
        outliers, iqr_factor: columns used to filter out outlier rows, applied in this order.
        scaling: the scaling method for all features. None disables scaling.

    Train and test
        test_share, stratify, seed: generate a split. split_column: use an existing split instead.
        With neither, every row is tagged ``full``. Imputation and encoding are fitted on the train split.
        trim_on_all: fit bins and outlier bounds on both splits instead of only the train split.
        scale_per_split: scale each split with its own statistics instead of the train split's.

    Models
        models: the models ``search_variants`` trains in every trial, from ``logistic`` and ``boosted``.
        baseline_models: the models it also trains on each unmodified variant.
        boosting: the ``Boosting`` fields used for all tree training.
    """

    target: str
    code_target: bool = True
    key: Names = ()
    keep: Names = ()
    remove: Names = ()
    sentinel: float | None = None
    null_threshold: float | None = 0.8
    discrete_threshold: int | None = None

    json: Names = ()
    radix: Names = ()
    mixed: Names = ()
    mixed_slice: tuple[int, int] = (0, 1)
    dates: Names = ()
    date_features: Names = ("year", "month", "day", "time_seconds")
    date_patterns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    strict_dates: bool = False
    vectors: Names = ()
    pca_components: int = 3
    texts: Names = ()
    encoder: EncoderFactory | str | None = None
    embedding_size: int = EMBEDDING_SIZE

    strategies: Names = ("median",)
    one_hot: Names = ()
    unseen_code: int | None = None
    binned: Names = ()
    binning: str = "equalfrequency"
    outliers: Names = ()
    iqr_factor: float = IQR_FACTOR
    scaling: str | None = "minmax"

    test_share: float | None = None
    stratify: bool = True
    seed: int = 0
    split_column: str | None = None
    trim_on_all: bool = False
    scale_per_split: bool = False

    models: Names = ("logistic",)
    baseline_models: Names = ()
    boosting: Boosting = Boosting()

    def __post_init__(self):
        for setting in fields(self):
            if setting.type is Names:
                object.__setattr__(
                    self, setting.name, _deduplicate_names(getattr(self, setting.name))
                )
        targets = _deduplicate_names(self.target)
        if len(targets) != 1:
            raise ValueError(
                f"exactly one target column is required, not {list(targets)}"
            )
        object.__setattr__(self, "target", targets[0])
        patterns = {
            name: [formats] if isinstance(formats, str) else list(formats)
            for name, formats in self.date_patterns.items()
        }
        object.__setattr__(self, "date_patterns", patterns)
        object.__setattr__(self, "dates", _deduplicate_names([*self.dates, *patterns]))
        if isinstance(self.boosting, Mapping):
            object.__setattr__(self, "boosting", Boosting(**self.boosting))
        self._check_methods()
        self._check_columns()

    @classmethod
    def from_mapping(cls, config: Mapping[str, object]) -> "Settings":
        """Build settings from a mapping such as parsed JSON, rejecting unknown keys."""
        for name in config:
            require_choice("setting", name, [setting.name for setting in fields(cls)])
        return cls(**{"target": (), **config})

    @property
    def declared(self) -> tuple[str, ...]:
        """The columns that have a declared role."""
        return (
            *self.json,
            *self.radix,
            *self.mixed,
            *self.dates,
            *self.vectors,
            *self.texts,
        )

    @property
    def passengers(self) -> tuple[str, ...]:
        """The non-feature passthrough columns: the key, target and split column."""
        return (*self.key, self.target, *_deduplicate_names(self.split_column))

    def without(self, dropped: Names) -> "Settings":
        """Return a copy of the settings for the columns that remain after dropping these sparse columns."""
        attrs = ("vectors", "texts", "one_hot", "binned", "outliers")
        return replace(
            self,
            **{
                attr: [name for name in getattr(self, attr) if name not in dropped]
                for attr in attrs
            },
        )

    def _check_methods(self) -> None:
        for strategy in self.strategies:
            require_choice("imputation strategy", strategy, STRATEGIES)
        for feature in self.date_features:
            require_choice("date feature", feature, FEATURES)
        for model in (*self.models, *self.baseline_models):
            require_choice("model", model, SEARCH_MODELS)
        require_choice("binning", self.binning, BINNING_METHODS)
        require_choice("scaling", self.scaling, (*SCALING_METHODS, None))
        rules = {
            "at least one strategy is required": bool(self.strategies),
            "null_threshold must lie in (0, 1]": self.null_threshold is None
            or 0 < self.null_threshold <= 1,
            "test_share must lie in (0, 1)": self.test_share is None
            or 0 < self.test_share < 1,
            "give test_share or split_column, not both": self.test_share is None
            or self.split_column is None,
            "iqr_factor must not be negative": self.iqr_factor >= 0,
            "mixed_slice needs a start and an end": len(self.mixed_slice) == 2,
            "pca_components and embedding_size must be positive": min(
                self.pca_components, self.embedding_size
            )
            > 0,
        }
        for message, is_valid in rules.items():
            if not is_valid:
                raise ValueError(message)

    def _check_columns(self) -> None:
        binned_or_outlier_columns = {*self.binned, *self.outliers}
        role_counts = Counter(
            [
                *self.passengers,
                *self.declared,
                *self.remove,
                *self.one_hot,
                *binned_or_outlier_columns,
            ]
        )
        if conflicts := sorted(
            name for name, count in role_counts.items() if count > 1
        ):
            raise ValueError(f"the columns {conflicts} have conflicting roles")


def _deduplicate_names(names: Names | str | None) -> tuple[str, ...]:
    if isinstance(names, str):
        names = [name.strip() for name in names.split(",") if name.strip()]
    return tuple(dict.fromkeys(names or ()))
