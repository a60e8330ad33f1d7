import json

import numpy as np
import pandas as pd
import pytest

from ebbline.functions.formulas import derive_columns
from ebbline.queries.folder import Tables
from ebbline.schema import NUMERIC_FEATURES
from ebbline.transforms import scaling
from ebbline.transforms.categories import CategoryCodes
from ebbline.transforms.columns import align_columns, feature_columns, one_sided_columns
from ebbline.transforms.design import Design
from tests import made_up
from tests.comparing import to_pandas


@pytest.fixture(scope="module")
def cohorts(spark, data_root):
    return Tables(spark, str(data_root / "sf0.01")).cohorts()


def make_states_df(spark, *values):
    return made_up.make_df(
        spark, [{"state": value} for value in values], {"state": "string"}
    )


@pytest.mark.parametrize("inline_limit", [100, 1])
@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (["b", "B", None], {"B": 0, None: 1, "b": 2, "new": 1}),
        (["b", "B", "B"], {"B": 0, "b": 1, None: 2, "new": 2}),
    ],
)
def test_category_encoding_is_independent_of_inline_limit(
    spark, inline_limit, training, expected
):
    encoder = CategoryCodes.fit(
        "state", make_states_df(spark, *training), inline_limit=inline_limit
    )
    assert (
        dict(encoder.apply(make_states_df(spark, *expected), into="code").collect())
        == expected
    )


def test_one_hot_encodes_first_and_unseen_categories_as_zeros(spark):
    design = Design.fit(make_states_df(spark, "c", "a", "b"))
    rows = design.arrays(make_states_df(spark, "a", "b", "c", "new")).collect()
    assert design.names() == ["state_b", "state_c"]
    assert [row.features for row in rows] == [[0, 0], [1, 0], [0, 1], [0, 0]]


def test_high_cardinality_column_produces_sparse_vectors(spark):
    users_df = spark.range(120_000).selectExpr(
        "id AS user_id", "1.5D x", "lpad(id, 6, '0') state"
    )
    design = Design.fit(users_df)
    vectors = dict(
        design.vectors(users_df).where("user_id IN (0, 1, 119999)").collect()
    )
    assert (
        {vector.size for vector in vectors.values()}
        == {len(design.names())}
        == {120_000}
    )
    assert [list(vectors[user_id].indices) for user_id in sorted(vectors)] == [
        [0],
        [0, 1],
        [0, 119_999],
    ]


def test_align_columns_fills_or_drops_unmatched_columns(spark):
    train_df = spark.sql("SELECT 1 user_id, 1 churn, 2 shared, 3 ours, 'F' gender")
    test_df = spark.sql("SELECT 4.5D theirs, 6 shared, 2 user_id")
    assert dict(one_sided_columns(train_df, test_df).collect()) == {
        "ours": "train",
        "gender": "train",
        "theirs": "test",
    }
    filled_rows = [tuple(df.first()) for df in align_columns(train_df, test_df)]
    assert filled_rows == [(1, 1, 2, 3, "F", 0.0), (2, 6, 0, "Unknown", 4.5)]
    assert [
        *map(feature_columns, align_columns(train_df, test_df, common_only=True))
    ] == [["shared"]] * 2


def test_each_numeric_feature_has_exactly_one_distribution_type():
    grouped_features = [
        name for names in scaling.FEATURES_BY_DISTRIBUTION.values() for name in names
    ]
    assert sorted(grouped_features) == sorted(NUMERIC_FEATURES)


def test_standard_scaling_round_trips_through_json(spark):
    train_df = spark.range(1000).selectExpr("0.1D AS constant", "id % 2 * 4 AS varied")
    formulas = json.loads(
        json.dumps(scaling.standard_scaling(train_df, train_df.columns))
    )
    scaled = to_pandas(derive_columns(train_df, formulas))
    assert set(scaled.constant) == {0} and set(scaled.varied.round(12)) == {-1, 1}


def reference_mutual_information(values: pd.Series, churn: pd.Series) -> float:
    not_null = values.notna()
    bins = (values[not_null].rank(method="min") - 1) * 10 // not_null.sum()
    joint = pd.crosstab(bins, churn[not_null], normalize=True).to_numpy()
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log((joint / marginal_product)[joint > 0])).sum()
