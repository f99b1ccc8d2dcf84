"""Storage for trained classifiers. Models are plain data, so any SQL engine can inspect them."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlake.errors import NoModelError
from requestlake.operators.scoring import AgencyModel
from requestlake.schemas import TERMS_SCHEMA
from requestlake.sources.files import HadoopFolder

MODEL_PREFIX = "agency_model"


class ModelStore(ABC):
    """A collection of saved models whose names sort chronologically."""

    @abstractmethod
    def names(self) -> list[str]:
        """List the model names, oldest first."""

    @abstractmethod
    def load(self, name: str) -> AgencyModel:
        """Load a model by name without collecting its terms to the driver."""

    def latest(self) -> AgencyModel:
        """Load the most recently saved model."""
        names = self.names()
        if not names:
            raise NoModelError(
                "There is no saved model to score with. Train one first."
            )
        return self.load(names[-1])


class ModelFolder(ModelStore):
    """Stores each model in a subfolder: Parquet terms and a header that acts as a commit marker."""

    HEADER = "classes.json"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)

    def names(self) -> list[str]:
        return [
            path.split("/")[0]
            for path in self._folder.glob(f"{MODEL_PREFIX}_*/{self.HEADER}")
        ]

    def load(self, name: str) -> AgencyModel:
        if not self._folder.has(f"{name}/{self.HEADER}"):
            raise NoModelError(f"There is no model {name} in {self._folder.path}.")
        header = json.loads(self._folder.read_text(f"{name}/{self.HEADER}"))
        terms_df = self._spark.read.schema(TERMS_SCHEMA).parquet(
            self._folder.child(f"{name}/terms")
        )
        return AgencyModel(header["class_labels"], header["intercepts"], terms_df, name)

    def save(self, model: AgencyModel) -> AgencyModel:
        """Save a model under a new UTC-timestamped name and return it reloaded from storage."""
        name = self._folder.stamped_name(MODEL_PREFIX)
        model.terms.write.parquet(self._folder.child(f"{name}/terms"))
        header = {
            "class_labels": list(model.labels),
            "intercepts": list(model.intercepts),
        }
        self._folder.publish_text(f"{name}/{self.HEADER}", json.dumps(header))
        return self.load(name)


class ModelTables(ModelStore):
    """Reads models from two tables: one with a row per model, one with a row per model and term."""

    def __init__(self, models_df: DataFrame, terms_df: DataFrame):
        self._headers = {row.model_file: row for row in models_df.collect()}
        self._terms = terms_df

    def names(self) -> list[str]:
        return sorted(self._headers)

    def load(self, name: str) -> AgencyModel:
        if name not in self._headers:
            raise NoModelError(f"There is no model {name}.")
        header = self._headers[name]
        terms_df = self._terms.filter(F.col("model_file") == name).drop("model_file")
        return AgencyModel(header.class_labels, header.intercepts, terms_df, name)
