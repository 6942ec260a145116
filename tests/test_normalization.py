"""Test normalization end to end, from JSON input to result, on data small enough to verify by hand.

The listings and directory pages are synthetic.
"""

import json
import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from placewise.cli import main
from placewise.config import ListingRules
from placewise.encoders.sentence import (
    ModelEncoder,
    onnx_encoder,
    sentence_transformer_encoder,
)
from placewise.operators.dictionaries import NEIGHBOURHOODS
from placewise.plans.normalization import Normalization
from placewise.plans.runs import normalize_table
from placewise.sources.tables import Tables
from placewise.storage.store import Store
from tests.helpers import get_file_mtimes, get_physical_plan, stored_plans, table
from tests.odd_tables import START, build_page_html, url, write_table

CITIES = [
    "Belo Horizonte",
    "São João del Rei",
    "Pingo-d'Água",
    "Ipirá",
    "Uberlândia",
    "Ipira",
]
PAGES = {
    url("belo-horizonte", 1): build_page_html("Savassi", "Centro"),
    url("belo-horizonte", 2): build_page_html(" São <em>Bento</em> "),
    url("belo-horizonte", 3): build_page_html(),
    url("belo-horizonte", 4): build_page_html("Fantasma"),
    url("sao-joao-del-rei", 1): build_page_html("Centro", "F&aacute;bricas"),
    url("uberlandia", 2): build_page_html("Tibery"),
    url("contagem", 1): build_page_html("Eldorado"),
}
FIELDS = ["id", "id_modalidade", "status", "cidade", "bairro", "obs", "legacy"]
LISTINGS = [
    (0, 1, 1, "Ipira", "Centro", "", "x"),
    (2, 1, 1, "BELO HORIZONTE", "sao bento", ""),
    (3, 2, 2, "sao joao del rei", "Centro", ""),
    (None, None, None, None, None, None),
    (4, 3, 1, "", "Centro", ""),
    (None, 9, 3, "pingo-d'agua", None, ""),
    (5, 3, None, "Ipirá", "", ""),
    (6, 1, 1, "Uberlândia", "SAVASSI", ""),
    (14, 1, 1, "Ipira", "Centro", ""),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    payload = json.dumps([{"nome": name} for name in CITIES])
    fetches = [
        (n, page_url, START, 200, html)
        for n, (page_url, html) in enumerate(PAGES.items())
    ]
    write_table(folder / "directory_pages.parquet", "directory_pages", fetches)
    payloads = [(1, START, payload)]
    write_table(
        folder / "municipality_payloads.parquet", "municipality_payloads", payloads
    )
    (folder / "imoveis.json").write_text(
        json.dumps([dict(zip(FIELDS, row)) for row in LISTINGS])
    )
    return folder


@pytest.fixture(scope="module")
def result(spark, folder):
    return normalize_table(
        spark,
        f"{folder}/imoveis.json",
        input_format="json",
        sources_path=str(folder),
        store_path=f"{folder}/store",
        output_path=f"{folder}/output",
    )


def test_normalizes_listings_end_to_end(result):
    assert "obs" in result.columns and "legacy" not in result.columns
    rows = result.select(
        "row_idx", *FIELDS[:4], "cidade_estimada", "bairro_estimado"
    ).collect()
    assert sorted(rows) == [
        (1, 2, "Venda", "Ativo", "BELO HORIZONTE", "Belo Horizonte", "São Bento"),
        (2, 3, "Aluguel", "Inativo", "sao joao del rei", "São João del Rei", "Centro"),
        (5, None, "9", "3", "pingo-d'agua", "Pingo-d'Água", None),
        (6, 5, "Temporada", None, "Ipirá", "Ipira", None),
        (7, 6, "Venda", "Ativo", "Uberlândia", "Uberlândia", "Savassi"),
    ]


def test_stored_neighbourhood_dictionary(spark, folder, result):
    dictionary = Store(spark, f"{folder}/store").dictionary(NEIGHBOURHOODS).read()
    assert dictionary.orderBy("ord").collect() == [
        ("Savassi", "Belo Horizonte", 0),
        ("Centro", "Sao Joao Del Rei", 1),
        ("São Bento", "Belo Horizonte", 2),
        ("Fábricas", "Sao Joao Del Rei", 3),
    ]


def test_cli_reuses_store_and_overwrites_output(spark, folder, result, tmp_path):
    (tmp_path / "in.csv").write_text("Town,Part of town\nuberlandai,savasi\n,Centro\n")
    spark.range(3).write.parquet(f"{tmp_path}/out")
    before = get_file_mtimes(folder / "store")
    main(
        [
            "normalize",
            f"{tmp_path}/in.csv",
            f"{tmp_path}/out",
            f"--store={folder}/store",
        ]
        + ["--format=csv", "--places-only", "--city-column=Town"]
        + ["--neighbourhood-column=Part of town", f"--csv={tmp_path}/csv"]
    )
    assert get_file_mtimes(folder / "store") == before
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    assert next(tmp_path.glob("csv/*.csv")).read_text("utf-8").splitlines() == [
        "row_idx,Town,Part of town,cidade_estimada,bairro_estimado",
        "0,uberlandai,savasi,Uberlândia,Savassi",
    ]


def test_cli_reads_spreadsheet_export(spark, folder, result, tmp_path, capsys):
    body = "cep;cidade;bairro;valor\r\n01310;pingo-d’água;“Centro”;€ 1,5\r\n"
    (tmp_path / "in.csv").write_bytes(body.encode("windows-1252"))
    command = [
        "normalize",
        f"{tmp_path}/in.csv",
        f"{tmp_path}/out",
        f"--store={folder}/store",
    ]
    command += ["--format=csv", "--places-only", "--read-option=encoding=windows-1252"]
    command += ["--schema=cep string, cidade string, bairro string, valor string"]
    main([*command, "--read-option=sep=;"])
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [
        (0, "01310", "pingo-d’água", "“Centro”", "€ 1,5", "Pingo-d'Água", "Centro")
    ]
    with pytest.raises(SystemExit):
        main([*command, "--read-option=sep"])
    assert "KEY=VALUE" in capsys.readouterr().err


def test_cli_imports_json_dictionaries(spark, tmp_path):
    for kind, body in [
        ("cidades", '{"bh": "Belo Horizonte"}'),
        ("bairros", '{"B": "", "b": ""}'),
    ]:
        (tmp_path / f"{kind}.json").write_text(body)
        main(
            [
                "import-dictionary",
                kind,
                f"{tmp_path}/{kind}.json",
                f"--store={tmp_path}/store",
            ]
        )
    raw_df = table(spark, [(1, "BH", "b")], "n int, city string, part string")
    rules = ListingRules.places_only("n", "city", "part")
    run = Normalization(raw_df, store=Store(spark, f"{tmp_path}/store"), rules=rules)
    assert run.result().collect() == [(1, "BH", "b", "Belo Horizonte", "B")]


def test_rejects_output_path_that_would_overwrite_input(spark, folder):
    with pytest.raises(ValueError, match="would delete"):
        normalize_table(
            spark, f"{folder}/imoveis.json", store_path="s", output_path=f"{folder}/"
        )


def test_cli_lists_and_runs_jobs(spark, odd, tmp_path, capsys):
    main(["jobs"])
    assert "rejected_listings" in capsys.readouterr().out
    main(["run", "profile_listing_columns", odd.folder, f"--output={tmp_path}/profile"])
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 15
    with pytest.raises(SystemExit, match="model_dir"):
        main(["run", "clean_listings", odd.folder, "--model-dir=model"])


def test_listings_are_never_shuffled(spark, odd):
    tables = Tables(spark, odd.folder)
    plan = get_physical_plan(Normalization(tables.read("listings"), tables).normalized)
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_full_run_scans_names_once_and_limits_checkpoints(spark, odd, tmp_path):
    paths = {
        "store_path": str(tmp_path / "store"),
        "output_path": str(tmp_path / "out"),
    }
    with stored_plans() as plans:
        normalize_table(
            spark, f"{odd.folder}/listings.parquet", sources_path=odd.folder, **paths
        )
    n_checkpoints = len(plans) - len(list(tmp_path.rglob("_SUCCESS")))
    assert len(re.findall("ReadSchema: .*cidade", "\n".join(plans))) == 2
    assert n_checkpoints <= 8


def test_missing_dictionary_requires_sources(spark, odd, tmp_path):
    raw_df = Tables(spark, odd.folder).read("listings")
    run = Normalization(raw_df, store=Store(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="has no sources"):
        run.result()


def test_supports_custom_model_encoder(spark, folder):
    def load_model():
        capital_scores = {"belo horizonte": 1.0, "a capital": 3.0, "?": np.nan}
        return lambda texts: np.array(
            [[capital_scores.get(text, 0), 0.1] for text in texts]
        )

    raw_df = table(
        spark,
        [(1, "a capital", None), (2, "?", None)],
        "n int, city string, part string",
    )
    rules = ListingRules.places_only("n", "city", "part")
    run = Normalization(
        raw_df,
        Tables(spark, str(folder)),
        None,
        ModelEncoder("toy", 2, load_model),
        rules,
    )
    matches = dict(run.city_matches.select("cidade", "city_name").collect())
    assert matches == {"a capital": "Belo Horizonte", "?": None}


def test_sentence_transformer_is_loaded_by_name(monkeypatch):
    class FakeModel(str):
        def encode(self, texts):
            return [f"{self}: {text}" for text in texts]

    encoder = sentence_transformer_encoder("team/model")
    fake_package = SimpleNamespace(SentenceTransformer=FakeModel)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_package)
    assert (encoder.encoder_id, encoder.load()(["a"])) == (
        "sentence-team_model",
        ["team/model: a"],
    )


def test_rejects_incomplete_model_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx and tokenizer.json"):
        onnx_encoder(spark, str(tmp_path))
