"""Gradient-boosted trees on log loss.

Boosting is a long chain of small steps, with two plans that give the same trees. Large fits share
one distributed histogram pass per level (``shared_passes``). Where a fit's rows fit one task, those
thousands of jobs would be all overhead, so one shuffle deals the settings and folds out to tasks.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ebbline.functions.events import seeded_uniform
from ebbline.functions.formulas import derive_columns, number
from ebbline.models.base import ClassSizes
from ebbline.models.growing import (
    NODE_DTYPE,
    BoostingTaskParams,
    fit_boosted_trees,
    predict_leaf_values,
    sigmoid,
)
from ebbline.models.shared_passes import fit_boosters_distributed
from ebbline.operators.matrices import as_matrix, map_rows
from ebbline.operators.sampling import SEED

_SCORED_AT_ONCE = 256
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Prior log-odds, and the nodes of the trees that add to them."""

    prior: float
    nodes: np.ndarray
    roots: Sequence[int]
    width: int

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return len(self.roots)

    def importances(self) -> np.ndarray:
        """Each feature's share of the gain of all splits."""
        gains = np.bincount(self.nodes["feature"], self.nodes["gain"], self.width)
        return gains / (gains.sum() or 1)

    def score(self, frame: DataFrame, into: str = "score") -> DataFrame:
        def probabilities(rows: np.ndarray) -> np.ndarray:
            blocks = np.split(rows, range(_SCORED_AT_ONCE, len(rows), _SCORED_AT_ONCE))
            sums = [
                predict_leaf_values(self.nodes, self.roots, block).sum(axis=1)
                for block in blocks
            ]
            return sigmoid(self.prior + np.concatenate(sums))[:, None]

        return frame.withColumn(
            into, map_rows(vector_to_array("features"), probabilities)[0]
        )


@dataclass(frozen=True)
class Boosting:
    """The settings of a booster. One seed gives one model on any cluster and input layout.

    Attributes:
        depth: The most levels of a tree; ``None`` for any.
        leaves: The most leaves of a tree, which then takes its best splits first.
        balanced: Whether the churners weigh as much as the stayers in total.
        fit_rows: An optional bound on the labelled rows that a fit learns from: of more, a seeded
            sample of about this size is drawn. Scoring always covers all users.
        task_rows: The most rows of a fit that runs in one task. It has no effect on the model.
    """

    rounds: int = 100
    depth: int | None = 6
    rate: float = 0.1
    leaf_size: int = 1
    leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    balanced: bool = False
    bins: int = 255
    fit_rows: int | None = None
    task_rows: int = 200_000
    seed: int = SEED

    def fit(self, examples: DataFrame) -> BoostedTrees:
        return self.fit_together([self], examples, ["true"])[0][0]

    @staticmethod
    def fit_together(
        boosters: Sequence["Boosting"], examples: DataFrame, subsets: Sequence[str]
    ) -> list[list[BoostedTrees]]:
        """Every booster on every subset. All of them share their scans and jobs."""
        sizes = ClassSizes.of_subsets(examples, subsets)
        fits = [
            _FitSpec(booster, subset, sum(size))
            for booster in boosters
            for subset, size in zip(subsets, sizes, strict=True)
        ]
        return [
            list(row)
            for row in itertools.batched(_run_fits(examples, fits), len(subsets))
        ]


@dataclass(frozen=True)
class EarlyStopping:
    """Boosting that stops once ``patience`` further trees have not lowered the validation loss."""

    booster: Boosting = Boosting(
        rounds=500,
        depth=None,
        rate=0.05,
        leaf_size=20,
        leaves=31,
        row_share=0.8,
        feature_share=0.8,
        balanced=True,
    )
    patience: int = 50

    def fit(self, examples: DataFrame, validation: DataFrame) -> BoostedTrees:
        """One fit, cut at its best tree. The booster's bounds cover both tables together."""
        columns = ("user_id", "churn", "features")
        both = examples.selectExpr(*columns, "false AS held_out").union(
            validation.selectExpr(*columns, "true")
        )
        size = sum(ClassSizes.of(examples)) + validation.count()
        return _run_fits(
            both, [_FitSpec(self.booster, "true", size, self.patience)], "held_out"
        )[0]


class _FitSpec(NamedTuple):
    """A booster, the condition that its rows meet, and their number."""

    booster: Boosting
    subset: str
    size: int
    patience: int = 0

    def schedule(self) -> BoostingTaskParams:
        settings = asdict(self.booster) | {"patience": self.patience}
        return BoostingTaskParams(
            *(settings[name] for name in BoostingTaskParams._fields)
        )

    def rows(self) -> int:
        return min(self.size, self.booster.fit_rows or self.size)

    def condition(self) -> str:
        return f"(({self.subset}) AND draw < {number(self.rows() / self.size)})"

    def fits_a_task(self) -> bool:
        return self.rows() <= self.booster.task_rows

    def effort(self) -> float:
        """A rough measure, by which fits on the same rows are spread evenly."""
        booster = self.booster
        leaves = min(booster.leaves or self.size, 2 ** (booster.depth or 30))
        return booster.rounds * booster.row_share * booster.feature_share * leaves**0.5


def _run_fits(
    examples: DataFrame, fits: list[_FitSpec], held_out: str = "false"
) -> list[BoostedTrees]:
    draw = seeded_uniform(SEED, "boosting sample", "user_id", "x")
    unpacked = examples.withColumn("x", vector_to_array("features"))
    rows = derive_columns(unpacked, {"draw": draw, "held_out": held_out})
    models = {}
    for small, plan in ((True, _fit_per_partition), (False, _fit_distributed)):
        if chosen := [fit for fit in fits if fit.fits_a_task() == small]:
            models.update(zip(chosen, plan(rows, chosen), strict=True))
    return [models[fit] for fit in fits]


def _fit_distributed(rows: DataFrame, fits: list[_FitSpec]) -> list[BoostedTrees]:
    conditions = [fit.condition() for fit in fits]
    schedules = [fit.schedule() for fit in fits]
    width = rows.selectExpr("size(x)").first()[0]
    grown = fit_boosters_distributed(rows, conditions, schedules)
    return [BoostedTrees(*model, width) for model in grown]


def _group_fits(fits: list[_FitSpec], tasks: int) -> list[list[int]]:
    """The places of the fits in about so many teams, each of which needs one copy of its rows."""
    conditions = [fit.condition() for fit in fits]
    teams = []
    for condition in (distinct := dict.fromkeys(conditions)):
        own = [[] for _ in range(max(tasks // len(distinct), 1))]
        places = [place for place in range(len(fits)) if conditions[place] == condition]
        for place in sorted(places, key=lambda place: -fits[place].effort()):
            min(
                own, key=lambda team: sum(fits[member].effort() for member in team)
            ).append(place)
        teams += filter(None, own)
    return teams


def _sort_by_draw(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows by draw, held-out ones last. Their ``x`` is copied just once, into a matrix."""
    order = np.lexsort([rows[name].to_numpy() for name in ("draw", "held_out")])
    batches = rows["x"].chunks
    x = np.empty((len(rows), len(rows["x"][0])))
    places = np.split(order.argsort(), np.cumsum([*map(len, batches)])[:-1])
    for batch, own in zip(batches, places, strict=True):
        x[own] = as_matrix(batch)
    return rows.drop_columns("x").take(order), x


def _fit_per_partition(rows: DataFrame, fits: list[_FitSpec]) -> list[BoostedTrees]:
    """Deal each team of fits its rows in a partition of its own, and collect the models."""
    teams = _group_fits(
        fits, _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    takers = [
        f"IF({fits[team[0]].condition()}, {place}, NULL)"
        for place, team in enumerate(teams)
    ]
    team_numbers = f"explode(array_compact(array({', '.join(takers)}))) AS team"
    repeated = rows.selectExpr(team_numbers, "draw", "churn", "x", "held_out")
    dealt = repeated.repartitionById(len(teams), "team")
    schedules = [fit.schedule() for fit in fits]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, x = _sort_by_draw(pa.Table.from_batches(batches))
        churn, draws, held_out = (
            own[name].to_numpy() for name in ("churn", "draw", "held_out")
        )
        for place in teams[own["team"][0].as_py()]:
            fitted = len(x) - held_out.sum()
            prior, nodes, roots = fit_boosted_trees(
                x, churn, draws, fitted, schedules[place]
            )
            model = {
                "prior": prior,
                "nodes": nodes.tobytes(),
                "roots": roots,
                "width": x.shape[1],
            }
            yield pa.RecordBatch.from_pylist([{"fit": place, **model}])

    layout = "fit bigint, prior double, nodes binary, roots array<bigint>, width bigint"
    return [
        BoostedTrees(
            row.prior, np.frombuffer(row.nodes, NODE_DTYPE), row.roots, row.width
        )
        for row in sorted(dealt.mapInArrow(fit_partition, layout).collect())
    ]
