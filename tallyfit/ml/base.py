"""Base classes for pipeline stages, providing keyword parameters and persistence."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from tallyfit.sources.outputs import OpenRun, Run, get_latest_run, publish


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that is persisted by saving its parameters."""

    defaults: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class TableBackedModel(PersistableStage, Model):
    """A fitted model whose ``state`` contains tables that are saved alongside its parameters."""

    state: Any

    def holding(self, state: Any) -> Self:
        """Set the model state and return ``self``."""
        self.state = state
        return self

    @abstractmethod
    def save_state(self, run: OpenRun) -> None:
        """Save the model state to ``run``."""

    @abstractmethod
    def load_state(self, run: Run) -> Any:
        """Load the state written by :meth:`save_state`."""

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the state."""
        return _TableBackedModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the parameters and the state."""
        return _TableBackedModelReader(cls)


class _TableBackedModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        with publish(self.sparkSession, f"{path}/state") as run:
            self.instance.save_state(run)


class _TableBackedModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        model = super().load(path)
        return model.holding(
            model.load_state(get_latest_run(self.sparkSession, f"{path}/state"))
        )
