"""Encoders that run distributed batch inference with a pretrained sentence model."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, when, xxhash64
from pyspark.sql.types import ArrayType, FloatType

from placewise.functions.arrays import valid_vector_or_null
from placewise.functions.columns import quoted
from placewise.operators.matrices import normalize_rows
from placewise.operators.nearest import VECTOR_COL
from placewise.storage.files import to_arrow_uri, exists
from placewise.storage.scratch import resolve_work_folder

Model = Callable[[list[str]], np.ndarray]

_ONNX_FILES = ("model.onnx", "tokenizer.json")


@dataclass(frozen=True)
class ModelEncoder:
    """Wraps any model that maps a list of texts to one `width`-dimensional embedding per text.

    `load` runs once per Python worker and returns the model, so the weights are never serialized
    with a task. Vectors are L2-normalised.
    """

    encoder_id: str
    width: int
    load: Callable[[], Model]
    batch_size: int = 64

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        load_model = self.load

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()
            return lambda texts: normalize_rows(
                np.asarray(model(texts.ravel().tolist()), np.float32)
            )

        predict_udf = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(FloatType()),
            batch_size=self.batch_size,
        )
        text = col(quoted(column))
        embedded_df = df.withColumn(VECTOR_COL, predict_udf(coalesce(text, lit(""))))
        return embedded_df.withColumn(
            VECTOR_COL,
            when(text.isNotNull(), valid_vector_or_null(VECTOR_COL, self.width)),
        )


def onnx_encoder(
    spark: SparkSession, model_dir: str, width: int = 384, window_tokens: int = 256
) -> ModelEncoder:
    """A transformer exported as `model.onnx` and `tokenizer.json`, with mean pooling.

    Executors read `folder` themselves and need `onnxruntime` and `tokenizers`. A text longer than
    `window_tokens` is pooled over several windows rather than cut off.
    """
    paths = [f"{model_dir}/{name}" for name in _ONNX_FILES]
    if not all(exists(spark, path) for path in paths):
        raise FileNotFoundError(f"{model_dir} must hold {' and '.join(_ONNX_FILES)}.")
    files_df = spark.read.format("binaryFile").load(paths)
    digest = files_df.agg(F.hex(bit_xor(xxhash64("content")))).first()[0].lower()
    uris = [to_arrow_uri(spark, path) for path in paths]

    def load_model() -> Model:
        return _load_onnx(*map(_read_bytes, uris), width, window_tokens)

    return ModelEncoder(f"onnx-{digest}-{window_tokens}", width, load_model)


def table_encoder(
    models_df: DataFrame, width: int = 384, window_tokens: int = 256
) -> ModelEncoder:
    """Like `onnx_encoder`, using `network` and `tokenizer` from the row with the highest `model_id`.

    The model is distributed to executors through shared storage, so its size is not a constraint.
    """
    model_dir = resolve_work_folder(models_df.sparkSession)
    export_model(models_df, model_dir)
    return onnx_encoder(models_df.sparkSession, model_dir, width, window_tokens)


def export_model(models_df: DataFrame, model_dir: str) -> None:
    """Export the model with the highest `model_id` to a new directory for `onnx_encoder`.

    The task that reads the row writes the files. Each write is atomic, even if the task runs twice.
    """
    model_id = models_df.agg(F.max("model_id")).first()[0]
    if model_id is None:
        raise ValueError("The table holds no sentence model.")
    if exists(models_df.sparkSession, model_dir):
        raise FileExistsError(f"{model_dir} exists already.")
    uri = to_arrow_uri(models_df.sparkSession, model_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_system.create_dir(root)
            for name, contents in zip(_ONNX_FILES, batch.columns):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(contents[0].as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["model_id"])

    latest_df = models_df.filter(col("model_id") == model_id).select(
        "network", "tokenizer", "model_id"
    )
    latest_df.mapInArrow(write_files, latest_df.select("model_id").schema).collect()


def sentence_transformer_encoder(model_name: str, width: int = 384) -> ModelEncoder:
    """Create a `sentence-transformers` encoder. The package must be installed on the executors."""

    def load_model() -> Model:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "Install sentence-transformers on the executors."
            ) from error
        return SentenceTransformer(model_name).encode

    return ModelEncoder(
        "sentence-" + re.sub(r"[^\w.-]", "_", model_name), width, load_model
    )


def _load_onnx(
    model_bytes: bytes, tokenizer_bytes: bytes, width: int, window_tokens: int
) -> Model:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_bytes, options)
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_tokens)

    def sum_token_embeddings(token_ids: list[list[int]]) -> np.ndarray:
        input_ids = np.array(token_ids, np.int64)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": np.ones_like(input_ids),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        return session.run(None, input_feed)[0].sum(axis=1)

    def encode(texts: list[str]) -> np.ndarray:
        # Batch windows by length, so that one long text does not force padding on a whole batch.
        windows_by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for row, encoding in enumerate(map(tokenizer.encode, texts)):
            for window in filter(len, (encoding, *encoding.overflowing)):
                windows_by_length.setdefault(len(window), []).append((row, window.ids))
        sums = np.zeros((len(texts), width), np.float32)
        for windows in windows_by_length.values():
            row_indices, token_ids = zip(*windows)
            np.add.at(sums, list(row_indices), sum_token_embeddings(list(token_ids)))
        return sums

    return encode


def _read_bytes(uri: str) -> bytes:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        return file.read()
