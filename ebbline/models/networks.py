"""Feed-forward networks on standardised features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ebbline.functions.events import seeded_uniform
from ebbline.functions.formulas import derive_columns, to_aliased_columns
from ebbline.models.base import Classifier, ClassSizes, fit_estimator
from ebbline.operators.sampling import SEED, VALID_SHARE
from ebbline.runtime import run_concurrently, materialize

# MLlib averages the loss over blocks of this many consecutive rows within a partition.
_BLOCK_ROWS = 128
_SMALLEST_TASK = 1 << 12


@dataclass(frozen=True)
class Network:
    """A class-balanced multilayer perceptron.

    MLlib's perceptron does not support sample weights, so the minority class is oversampled by its
    class weight. Fractional weights are handled by seeded stochastic rounding.
    """

    hidden: Sequence[int] = (128, 64)
    passes: int = 30
    seed: int = SEED

    def fit(self, examples: DataFrame) -> Classifier:
        class_sizes = ClassSizes.of(examples)
        weight = f"{max(class_sizes)} / IF(churn = 1, {class_sizes.churners}, {class_sizes.stayers})"
        copies = (
            f"int(floor({weight} + {seeded_uniform(self.seed, 'copies', 'user_id')}))"
        )
        return Classifier(self.fit_classes(examples, "churn", 2, copies))

    def fit_classes(
        self, examples: DataFrame, label: str, classes: int, copies: str = "1"
    ) -> PipelineModel:
        """Fit the scaler and network for a label expression valued from 0 to ``classes - 1``."""
        scaler = StandardScaler(
            inputCol="features", outputCol="_centred", withMean=True, withStd=False
        )
        centring = scaler.fit(examples)
        num_rows = examples.count()
        num_features = centring.mean.size
        # StandardScaler would use the sample standard deviation and zero out constant features.
        stds = centring.std.toArray() * math.sqrt((num_rows - 1) / num_rows)
        scaling = ElementwiseProduct(
            scalingVec=[1 / (std or 1) for std in stds],
            inputCol="_centred",
            outputCol="_standardised",
        )
        perceptron = MultilayerPerceptronClassifier(
            featuresCol="_standardised",
            layers=[num_features, *self.hidden, classes],
            maxIter=self.passes,
            blockSize=_BLOCK_ROWS,
            seed=self.seed,
        )
        oversampled_df = derive_columns(
            examples, {"label": f"explode(array_repeat(double({label}), {copies}))"}
        )
        repartitioned_df = _rebalance_partitions(
            oversampled_df.select("features", "label"), num_rows
        )
        standardised_df = scaling.transform(centring.transform(repartitioned_df))
        return PipelineModel(
            [centring, scaling, fit_estimator(perceptron, standardised_df)]
        )


def _rebalance_partitions(examples: DataFrame, rows: int) -> DataFrame:
    """Split a few large partitions into smaller ones to use all cores evenly.

    Blocks stay intact and in order, so repartitioning does not change the loss.
    """
    num_partitions = examples.rdd.getNumPartitions()
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    split_factor = min(
        num_cores // math.gcd(num_cores, num_partitions),
        rows // (num_partitions * _SMALLEST_TASK),
    )
    if split_factor < 2 or num_partitions >= 2 * num_cores:
        return examples
    indexed_df = derive_columns(examples, {"_row": "monotonically_increasing_id()"})
    partition_expr = f"int(spark_partition_id() * {split_factor} + (_row DIV {_BLOCK_ROWS}) % {split_factor})"
    repartitioned_df = derive_columns(
        indexed_df, {"_task": partition_expr}
    ).repartitionById(num_partitions * split_factor, "_task")
    return materialize(
        repartitioned_df.sortWithinPartitions("_row").select(*examples.columns)
    )


@dataclass(frozen=True)
class JointOutcomes:
    """A multi-label network whose binary outcomes share the hidden layers.

    Each combination of outcomes is a class (label powerset), so the network also learns which ones
    co-occur. An outcome's marginal probability is the sum over the combinations that include it.
    """

    outcomes: Sequence[str]
    model: PipelineModel

    @classmethod
    def fit(
        cls, network: Network, examples: DataFrame, outcomes: Sequence[str]
    ) -> "JointOutcomes":
        """Fit on ``features`` and a 0/1 column per outcome.

        The perceptron has no regularisation and becomes overconfident on small datasets, so it is
        trained for a quarter, half or all of ``network.passes``, whichever gives the lowest loss
        on a 20% validation split.
        """
        label_expr = " + ".join(
            f"{name} * {1 << bit}" for bit, name in enumerate(outcomes)
        )
        is_validation = (
            f"{seeded_uniform(network.seed, 'stopping', 'user_id')} < {VALID_SHARE}"
        )

        def train(max_iter: int, rows: DataFrame) -> "JointOutcomes":
            learner = replace(network, passes=max_iter)
            return cls(
                outcomes, learner.fit_classes(rows, label_expr, 1 << len(outcomes))
            )

        def compute_validation_loss(max_iter: int) -> tuple[float, int]:
            model = train(max_iter, examples.filter(f"NOT {is_validation}"))
            return model.log_loss(examples.filter(is_validation)), max_iter

        max_iter_grid = {math.ceil(network.passes / divisor) for divisor in (4, 2, 1)}
        _, best_max_iter = min(
            run_concurrently(
                examples.sparkSession, compute_validation_loss, max_iter_grid
            )
        )
        return train(best_max_iter, examples)

    def log_loss(self, examples: DataFrame) -> float:
        """Return the log loss, summed over all users and outcomes."""
        likelihoods = [
            f"IF({name} = 1, {name}_score, 1 - {name}_score)" for name in self.outcomes
        ]
        loss = f"-ln(greatest({' * '.join(likelihoods)}, 1e-300))"
        return self.score(examples).selectExpr(f"coalesce(sum({loss}), 0)").first()[0]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``<outcome>_score`` for every outcome."""

        def build_marginal_expr(bit: int) -> str:
            positive_classes = [
                c for c in range(1 << len(self.outcomes)) if c >> bit & 1
            ]
            return f"least({' + '.join(f'joint[{c}]' for c in positive_classes)}, 1)"

        scores = {
            f"{name}_score": build_marginal_expr(bit)
            for bit, name in enumerate(self.outcomes)
        }
        joint_df = self.model.transform(df).withColumn(
            "joint", vector_to_array("probability")
        )
        return joint_df.select(*df.columns, *to_aliased_columns(scores))
