"""Model interfaces required by the platform."""

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from blendbook.sources.files import FileSystemClient


class Model(Protocol):
    """Model interface. Training and scoring run separately and share only the files in `model_dir`."""

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        """Fit the model on the training layer and save it to the new directory `model_dir`."""

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Score panel rows, returning `obs_date`, `ticker` and `pred` (the probability of class 1)."""


class ExpressionModel(ABC):
    """A model saved as a small JSON artifact and scored in the JVM as a column expression."""

    ARTIFACT = "model.json"

    @abstractmethod
    def fit(self, train_df: DataFrame) -> dict:
        """Fit the model and return the artifact to save as JSON."""

    @abstractmethod
    def probability(self, artifact: dict) -> Column:
        """Build the column expression for the probability of class 1 from a saved artifact."""

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        FileSystemClient(train_df.sparkSession).create_json(
            f"{model_dir}/{self.ARTIFACT}", self.fit(train_df)
        )

    def load(self, spark: SparkSession, model_dir: str) -> dict:
        return FileSystemClient(spark).read_json(f"{model_dir}/{self.ARTIFACT}")

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        return df.withColumn(
            "pred", self.probability(self.load(df.sparkSession, model_dir))
        )
