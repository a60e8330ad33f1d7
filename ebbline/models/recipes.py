"""Model configurations used by the jobs."""

from dataclasses import dataclass, replace

from ebbline.models.adaboost import AdaBoost
from ebbline.models.base import Learner
from ebbline.models.boosting import Boosting, EarlyStopping
from ebbline.models.ensembles import BalancedForest, Blend, Stack
from ebbline.models.search import RandomSearch
from ebbline.models.trees import Forest
from ebbline.operators.decisions import BLEND_WEIGHTS

FOREST = Forest(trees=100, depth=10)
WINDOW_FOREST = Forest(trees=100, depth=10, leaf_size=5)


def _make_booster_variants(booster: Boosting) -> tuple[Boosting, Boosting, Boosting]:
    """Return three class-balanced variants for ensemble diversity: base, large-leaf, subsampled."""
    base = replace(booster, balanced=True)
    large_leaf = replace(base, leaf_size=20, feature_share=0.8, seed=base.seed + 1)
    subsampled = replace(base, row_share=0.8, feature_share=0.6, seed=base.seed + 2)
    return base, large_leaf, subsampled


@dataclass(frozen=True)
class EnsembleConfig:
    """Base learners and tuning settings used to build the jobs' ensembles."""

    blend_booster: Boosting
    blend_forest: Forest
    booster: Boosting
    stack_booster: Boosting
    stack_forest: Forest
    randomized_trees: Forest
    balanced_forest: BalancedForest
    adaboost: AdaBoost
    early_stopping: EarlyStopping
    search: RandomSearch

    def blend(self) -> Blend:
        """Blend boosted trees with a forest. This is the most accurate ensemble on new users."""
        weights = (BLEND_WEIGHTS["boosted"], BLEND_WEIGHTS["forest"])
        return Blend((self.blend_booster, self.blend_forest), weights)

    def stack(self) -> Stack:
        """Stack two boosters and a forest with a logistic regression meta-learner."""
        return Stack(
            (*_make_booster_variants(self.stack_booster)[:2], self.stack_forest)
        )

    def contenders(self) -> dict[str, Learner]:
        """Return the candidate tree ensembles for model selection."""
        return {
            "boosted": self.booster,
            "weighted_boosted": replace(self.booster, balanced=True),
            "voting": Blend(_make_booster_variants(self.booster)),
            "randomized_trees": self.randomized_trees,
            "adaboost": self.adaboost,
            "balanced_forest": self.balanced_forest,
            "stacked": self.stack(),
        }


FULL_CONFIG = EnsembleConfig(
    blend_booster=Boosting(rounds=400, depth=7, rate=0.03, row_share=0.85, leaf_size=3),
    blend_forest=Forest(trees=250, depth=12, leaf_size=6, seed=43),
    booster=Boosting(rounds=100, depth=6, rate=0.1),
    stack_booster=Boosting(rounds=50, depth=4, rate=0.1),
    stack_forest=Forest(trees=50, depth=6),
    randomized_trees=Forest(trees=100, depth=10, bootstrap=False),
    balanced_forest=BalancedForest(Forest(trees=100, depth=10), samples=5),
    adaboost=AdaBoost(rounds=100, rate=0.1),
    early_stopping=EarlyStopping(),
    search=RandomSearch(
        Boosting(balanced=True),
        grid={
            "rate": (0.01, 0.05, 0.1),
            "rounds": (100, 200, 300),
            "depth": (5, 10, 15, None),
            "leaves": (15, 31, 63, 127),
            "leaf_size": (10, 20, 50),
            "row_share": (0.7, 0.8, 0.9, 1.0),
            "feature_share": (0.7, 0.8, 0.9, 1.0),
        },
        draws=30,
    ),
)
