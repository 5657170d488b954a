"""Shared fixtures: one local Spark session and small Bronze frames."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pricelake.session import build_session

BRONZE_SCHEMA = (
    "source_index bigint, tipo_veiculo string, codigo_fipe string, nome_modelo string, "
    "nome_marca string, nome_combustivel string, sigla_combustivel string, ano_modelo double, "
    "zero_km boolean, valor_centavos bigint, valor_formatado string, mes_referencia int, "
    "ano_referencia int")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4, app_name="pricelake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-tests-"))
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="pricelake-test-run-")


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def base_rows(month: int = 9, year: int = 2026) -> list[tuple]:
    """Two clean rows of one month; the vehicles are made up for the tests."""
    return [
        (0, "moto", "814207-3", "Trilha 300 Rally", "Andorinha", "Gasolina", "g", 2021.0, False,
         1_874_900, "R$ 18.749,00", month, year),
        (1, "caminhão", "530916-8", "Cargueiro 24T", "Serrana", "Diesel", "d", 2018.0, False,
         26_310_500, "R$ 263.105,00", month, year),
    ]


def renumber(rows: list[tuple]) -> list[tuple]:
    return [(i,) + tuple(r[1:]) for i, r in enumerate(rows)]


@pytest.fixture
def bronze(spark):
    def make(rows):
        return spark.createDataFrame(renumber(rows), BRONZE_SCHEMA)
    return make
