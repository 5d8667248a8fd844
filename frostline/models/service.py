"""Versioned model releases. The most recently published release is used for scoring.

    releases/<name>/candidate/        the bundle trained for this release
    releases/<name>/<task>/           a copy of the previous model, if it was retained for this task
    decisions/<number>.json           both models' scores and the selected model's folder per task; written last

Releases are immutable and take effect only once their decision file is written, so an interrupted run leaves the
previous release active.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostline.errors import MissingModelError
from frostline.models.bundle import MANIFEST, MODEL_FOLDERS, ModelBundle
from frostline.models.encoder import ENCODER_ARTIFACTS
from frostline.models.learners import TASKS
from frostline.models.predictor import Predictor
from frostline.models.saved import SavedModels
from frostline.models.tree_model import TreeModel
from frostline.sources import files
from frostline.sources.tables import has_parquet_table, read_table


@dataclass(frozen=True)
class CompositePredictor(Predictor):
    """Combines the classifier of one predictor with the regressor of another."""

    for_risk: Predictor
    for_hours: Predictor

    @property
    def explainer(self) -> TreeModel:
        """The classifier's tree model."""
        return self.for_risk.explainer

    def with_raw_predictions(
        self, loads: DataFrame, probabilities: str, hours: str
    ) -> DataFrame:
        """Add the class probabilities from ``for_risk`` and the predicted hours from ``for_hours``."""
        # Run the classifier last so that the output keeps its route score, which its explanations depend on.
        with_hours_df = self.for_hours.with_raw_predictions(
            loads, "_unused", hours
        ).drop("_unused")
        return self.for_risk.with_raw_predictions(
            with_hours_df, probabilities, "_unused"
        ).drop("_unused")


def _list_decision_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, f"{folder}/decisions")
        if name.endswith(".json")
    ]


def resolve_model_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each task to the folder of its active model, which holds either a bundle or a ``model_trees`` table."""
    if decision_files := _list_decision_files(spark, folder):
        latest_decision = files.read_json(
            spark, f"{folder}/decisions/{decision_files[-1]}"
        )
        return {task: f"{folder}/{latest_decision[task]['model']}" for task in TASKS}
    return dict.fromkeys(TASKS, folder)


def load_models(spark: SparkSession, folders: Mapping[str, str]) -> Predictor:
    """Load the classifier and the regressor from the folders returned by ``resolve_model_folders``."""

    def load_predictor(folder: str) -> Predictor:
        if has_parquet_table(spark, folder, "model_trees"):
            return SavedModels.load(read_table(spark, folder, "model_trees"))
        if not any(
            files.exists(spark, f"{folder}/{artifact}")
            for artifact in (MANIFEST, *ENCODER_ARTIFACTS)
        ):
            raise MissingModelError(
                f"{folder} has no model_trees table; name a trained bundle as the model folder"
            )
        return ModelBundle.load(spark, folder)

    risk_folder, hours_folder = (folders[task] for task in TASKS)
    return (
        load_predictor(risk_folder)
        if risk_folder == hours_folder
        else CompositePredictor(
            load_predictor(risk_folder), load_predictor(hours_folder)
        )
    )


class StagedRelease:
    """A staged release, which is not visible to readers until it is published."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._number = f"{len(_list_decision_files(spark, folder)) + 1:06d}"
        self._path = f"{folder}/releases/{self._number}-{uuid.uuid4().hex[:12]}"
        self.candidate = f"{self._path}/candidate"

    def retain(self, task: str, source: str) -> str:
        """Copy the models at ``source`` into this release to keep it self-contained, and return the new folder."""
        has_trees = has_parquet_table(self._spark, source, "model_trees")
        for artifact in (
            ["model_trees.parquet"]
            if has_trees
            else [MANIFEST, *ENCODER_ARTIFACTS, *MODEL_FOLDERS.values()]
        ):
            files.copy(
                self._spark, f"{source}/{artifact}", f"{self._path}/{task}/{artifact}"
            )
        return f"{self._path}/{task}"

    def publish(
        self, selected_folders: Mapping[str, str], decisions: Mapping[str, dict]
    ) -> None:
        """Atomically promote the selected model for each task and record the reasons for the decision."""
        relative_paths = {
            task: {"model": selected_folders[task].removeprefix(f"{self._folder}/")}
            for task in TASKS
        }
        record = {task: decisions[task] | relative_paths[task] for task in TASKS}
        files.write_json_atomic(
            self._spark, f"{self._folder}/decisions/{self._number}.json", record
        )
