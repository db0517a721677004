"""Base classes for defining `pyspark.ml` pipeline stages as dataclasses."""

from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame


class Encoder(Estimator):
    """An estimator configured through dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Stage(Model, MLReadable, MLWritable):
    """A transformer that persists its dataclass fields: DataFrames as Parquet, everything else as JSON."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        """Return the `MLWriter` used by `save`."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the `MLReader` used by `load`."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        field_values = {
            field.name: getattr(self.stage, field.name) for field in fields(self.stage)
        }
        dataframe_fields = [
            name for name, value in field_values.items() if isinstance(value, DataFrame)
        ]
        for name in dataframe_fields:
            field_values.pop(name).write.parquet(f"{path}/{name}")
        DefaultParamsWriter.saveMetadata(
            self.stage,
            path,
            self.sparkSession,
            extraMetadata={"values": field_values, "tables": dataframe_fields},
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]) -> None:
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        dataframes = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self.stage_class(**metadata["values"], **dataframes)
