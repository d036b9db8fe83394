"""The withdrawal-risk model: category codes, scaler and logistic coefficients together.

It is saved in one folder as two tables, so it loads on any cluster file
system: the category codes (Parquet) and one row of parameters (JSON lines)
holding the threshold, the feature names, the scaler and the coefficients. Scoring is column arithmetic on the
feature matrix: codes by broadcast joins, then scaling and the linear score
as generated expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import EK, MODEL_FEATURES
from .encode import feature_matrix, replace_infinite
from .logistic import DEFAULT_THRESHOLD, LogisticCoefficients, predict
from .scale import StandardScaler

_CODES, _PARAMS = "codes", "parameters"
PARAMETERS_SCHEMA = ("threshold double, features array<string>, means array<double>, "
                     "stds array<double>, weights array<double>, intercept double")


class ModelNotFitted(ValueError):
    pass


@dataclass
class DropoutModel:
    codes: DataFrame | None = None
    scaler: StandardScaler | None = None
    coefficients: LogisticCoefficients | None = None
    threshold: float = DEFAULT_THRESHOLD
    feature_names: tuple[str, ...] = tuple(MODEL_FEATURES)

    @property
    def fitted(self) -> bool:
        return (self.codes is not None and self.scaler is not None
                and self.coefficients is not None)

    def _require_fitted(self) -> None:
        if not self.fitted:
            raise ModelNotFitted("the model has not been fitted")

    def matrix(self, features: DataFrame, label: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """The coded, finite feature matrix of enrolment feature rows, with the columns to ``keep``."""
        self._require_fitted()
        return replace_infinite(feature_matrix(features, self.codes, list(self.feature_names), label, keep))

    def score_matrix(self, matrix: DataFrame, use_threshold: bool = True) -> DataFrame:
        """Add probability and prediction to an unscaled feature matrix."""
        self._require_fitted()
        return predict(self.scaler.transform(matrix), self.coefficients,
                       self.threshold if use_threshold else None)

    def score(self, features: DataFrame, use_threshold: bool = True) -> DataFrame:
        """Score enrolment feature rows: EK, label, probability, prediction."""
        scored = self.score_matrix(self.matrix(features), use_threshold)
        return scored.select(*EK, "label", "probability", "prediction")

    def explain(self, features: DataFrame, top: int = 3) -> DataFrame:
        """What raises the risk of each flagged enrolment most: EK, probability, rank, feature, contribution.

        A contribution is the coefficient times the scaled value; with the
        intercept, all of a row's contributions add up to its log-odds. Only
        positive ones are listed, ties in feature order.
        """
        flagged = self.score_matrix(self.matrix(features)).where(F.col("prediction") == 1)
        parts = F.array(*[F.struct((-F.lit(w) * F.col("features")[i]).alias("lowered"), F.lit(i).alias("position"),
                                   F.lit(name).alias("feature"))
                          for i, (name, w) in enumerate(zip(self.feature_names, self.coefficients.weights))])
        raising = F.slice(F.array_sort(F.filter(parts, lambda p: p["lowered"] < 0)), 1, top)
        return (flagged.select(*EK, "probability", F.posexplode(raising).alias("place", "part"))
                .select(*EK, "probability", (F.col("place") + 1).alias("rank"), "part.feature",
                        (-F.col("part.lowered")).alias("contribution")))

    def save(self, path: str) -> None:
        """Write the model into ``path`` (replacing an earlier model there)."""
        self._require_fitted()
        spark = self.codes.sparkSession
        self.codes.write.mode("overwrite").parquet(f"{path}/{_CODES}")
        row = (float(self.threshold), list(self.feature_names), list(self.scaler.means),
               list(self.scaler.stds), list(self.coefficients.weights),
               float(self.coefficients.intercept))
        (spark.createDataFrame([row], PARAMETERS_SCHEMA).coalesce(1).write.mode("overwrite")
         .json(f"{path}/{_PARAMS}"))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/{_PARAMS}/_SUCCESS")
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DropoutModel":
        if not DropoutModel.exists(spark, path):
            raise FileNotFoundError(f"no saved model at {path}")
        p = spark.read.schema(PARAMETERS_SCHEMA).json(f"{path}/{_PARAMS}").first()
        names = tuple(p["features"])
        codes = spark.read.parquet(f"{path}/{_CODES}")
        scaler = StandardScaler(names, tuple(p["means"]), tuple(p["stds"]))
        coefficients = LogisticCoefficients(names, tuple(p["weights"]), float(p["intercept"]))
        return DropoutModel(codes, scaler, coefficients, float(p["threshold"]), names)
