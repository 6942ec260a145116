"""Tests comparing the sentence encoder with standard padded, masked, mean-pooled inference."""

import numpy as np
import onnxruntime
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from placewise.encoders.sentence import export_model, onnx_encoder, table_encoder
from placewise.jobs.common import RESULT_COLUMNS
from placewise.jobs.normalize import normalize_with_sentence_model
from tests.plain.dataset import Dataset

TEXTS = ["São João del Rei", "BH", " ", "城市", "belo horizont, perto do centro"]


@pytest.fixture(scope="module")
def data(data_root):
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="module")
def models(spark, data):
    return spark.read.parquet(f"{data.folder}/sentence_models.parquet")


@pytest.fixture(scope="module")
def plain_vectors(data):
    model = data.table("sentence_models")[-1]
    session = onnxruntime.InferenceSession(model.network)
    tokenizer = Tokenizer.from_str(model.tokenizer)
    tokenizer.enable_padding()

    def encode(texts):
        encodings = tokenizer.encode_batch(texts)
        ids = np.array([encoding.ids for encoding in encodings])
        mask = np.array([encoding.attention_mask for encoding in encodings])
        inputs = {"input_ids": ids, "attention_mask": mask, "token_type_ids": 0 * ids}
        pooled = (session.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)
        return pooled / np.linalg.norm(pooled, axis=1, keepdims=True)

    return encode


def test_table_and_folder_encoders_match_reference(
    spark, data, models, plain_vectors, tmp_path
):
    model = data.table("sentence_models")[-1]
    (tmp_path / "model.onnx").write_bytes(model.network)
    (tmp_path / "tokenizer.json").write_text(model.tokenizer, "utf-8")
    names = spark.createDataFrame(list(enumerate([*TEXTS, None])), "n int, name string")
    for encoder in (table_encoder(models), onnx_encoder(spark, str(tmp_path))):
        *vectors, null_vector = (
            row.vector for row in encoder.embed(names, "name").sort("n").collect()
        )
        assert np.array(vectors) == pytest.approx(plain_vectors(TEXTS), abs=1e-5)
        assert null_vector is None


def test_text_longer_than_model_window_is_not_truncated(models):
    model = table_encoder(models, window_tokens=6).load()
    full_vector, first_vector, second_vector = model(["a b c d e f", "a b c d", "e f"])
    assert full_vector == pytest.approx(first_vector + second_vector, abs=1e-4)


def test_rejects_missing_model_and_existing_export_folder(models, tmp_path):
    with pytest.raises(ValueError, match="no sentence model"):
        table_encoder(models.limit(0))
    with pytest.raises(FileExistsError):
        export_model(models, str(tmp_path))


def test_oversized_model_is_not_broadcast(
    spark, models, plain_vectors, tiny_limits, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pytest.fail)
    older_models = models.withColumns(
        {"model_id": lit(-1), "network": lit(b"superseded")}
    )
    names = spark.createDataFrame(list(enumerate(TEXTS)), "n int, name string")
    rows = table_encoder(older_models.union(models)).embed(names, "name").collect()
    assert np.array([row.vector for row in rows]) == pytest.approx(
        plain_vectors(TEXTS), abs=1e-5
    )


def test_normalization_matches_each_name_to_nearest_embedding(
    spark, data, plain_vectors
):
    result = normalize_with_sentence_model(spark, data.folder)
    rows = result.collect()
    assert tuple(result.columns) == RESULT_COLUMNS
    assert sorted(row.row_idx for row in rows) == [row.row_idx for row in data.kept]

    key_vectors = plain_vectors(list(data.cities))
    canonical_names = np.array(list(data.cities.values()))
    for raw_name, matched_name in {
        row.cidade: row.cidade_estimada for row in rows
    }.items():
        similarities = key_vectors @ plain_vectors([raw_name])[0]
        assert similarities[canonical_names == matched_name].max() == pytest.approx(
            similarities.max(), abs=1e-5
        )

    matches = {row.bairro: row.bairro_estimado for row in rows if row.bairro}
    candidate_vectors = plain_vectors(list(set(matches.values())))
    for query_vector, match_vector in map(plain_vectors, map(list, matches.items())):
        assert match_vector @ query_vector == pytest.approx(
            (candidate_vectors @ query_vector).max(), abs=1e-5
        )
