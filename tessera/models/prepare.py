"""Automatic feature preparation, fitted on training rows only and saved inside the model.

Numbers and booleans are cast to double and NULLs imputed with the training mean; text and dates
become categories (``StringIndexer`` + ``OneHotEncoder`` with an extra slot for NULL and unseen
values), so scoring accepts anything the training data did not show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def split_kinds(df: DataFrame, features: Sequence[str]) -> tuple[list[str], list[str]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in features if isinstance(types[c], NUMERIC)]
    categorical = [c for c in features if c not in numeric]
    return numeric, categorical


def feature_stages(df: DataFrame, features: Sequence[str], output: str = "features", impute: bool = True,
                   constant: Sequence[str] = ()) -> list:
    """The preparation steps; ``constant`` features become 0, so that a linear model gives them no weight."""
    numeric, categorical = split_kinds(df, features)
    casts = [f"{'0D' if c in constant else f'CAST(`{c}` AS DOUBLE)'} AS `__num_{c}`" for c in numeric]
    casts += [f"CAST(`{c}` AS STRING) AS `__cat_{c}`" for c in categorical]
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(casts)} FROM __THIS__")]
    num_cols = [f"__num_{c}" for c in numeric]
    if numeric and impute:
        stages.append(Imputer(inputCols=num_cols, outputCols=[f"__imp_{c}" for c in numeric], strategy="mean"))
        num_cols = [f"__imp_{c}" for c in numeric]
    vec_cols = list(num_cols)
    if categorical:
        idx = [f"__idx_{c}" for c in categorical]
        ohe = [f"__ohe_{c}" for c in categorical]
        stages.append(StringIndexer(inputCols=[f"__cat_{c}" for c in categorical], outputCols=idx,
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep", dropLast=False))
        vec_cols += ohe
    stages.append(VectorAssembler(inputCols=vec_cols, outputCol=output, handleInvalid="keep"))
    return stages


def fit(train: DataFrame, features: Sequence[str], estimator, impute: bool = True,
        constant: Sequence[str] = ()) -> PipelineModel:
    return Pipeline(stages=feature_stages(train, features, impute=impute, constant=constant) + [estimator]).fit(train)
