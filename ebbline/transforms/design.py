"""Assembly of feature columns into a design matrix with a fixed layout."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbline.operators.matrices import to_double_array
from ebbline.transforms.categories import Indicators
from ebbline.transforms.columns import category_columns, numeric_columns


@dataclass(frozen=True)
class Design:
    """Feature vector layout: numeric features (nulls filled with 0), then one-hot categoricals."""

    numeric: tuple[str, ...]
    indicators: tuple[Indicators, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Design":
        """Fit the layout on all feature columns of the training data, in schema order."""
        encoders = (
            Indicators.fit(column, train_df) for column in category_columns(train_df)
        )
        return cls(tuple(numeric_columns(train_df)), tuple(encoders))

    def names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [
            *self.numeric,
            *(name for encoder in self.indicators for name in encoder.names()),
        ]

    def vectors(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with an MLlib ``features`` vector, sparse when beneficial."""
        source_columns = {
            *self.numeric,
            *(encoder.codes.column for encoder in self.indicators),
        }
        passthrough_columns = [
            name for name in df.columns if name not in source_columns
        ]
        numeric_vector = array_to_vector(to_double_array(self.numeric, fill=0))
        encoders = [encoder for encoder in self.indicators if encoder.size]
        if not encoders:
            return df.select(*passthrough_columns, numeric_vector.alias("features"))

        numeric_metadata = {"ml_attr": {"num_attrs": len(self.numeric)}}
        encoded_df = df.select(
            "*", numeric_vector.alias("_numbers", metadata=numeric_metadata)
        )
        for encoder in encoders:
            encoded_df = encoder.apply(encoded_df)
        input_columns = ["_numbers"] * bool(self.numeric) + [
            encoder.codes.column for encoder in encoders
        ]
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded_df)
        # Drop VectorAssembler's per-feature metadata, which would bloat every downstream plan.
        num_features = len(self.numeric) + sum(encoder.size for encoder in encoders)
        features = col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": num_features}}
        )
        return assembled_df.select(*passthrough_columns, features)

    def arrays(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a dense ``features`` array."""
        return self.vectors(df).withColumn("features", vector_to_array("features"))
