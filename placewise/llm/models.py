"""Resolve tokenizer paths and broadcast size-bounded models to the executors."""

from __future__ import annotations

import os
import pickle
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The file is read only on the machine that submits the job.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(tokenizer_dir, name))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object along with its class, so executors do not need the package installed.

    Each Python worker deserializes it once and reuses it, including any cached state, across tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass
class _PickleByValue:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
