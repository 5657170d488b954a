"""Column contract of the vehicle-price data and fixed lookup values.

The names are the source column names of the landed snapshots; they are kept
unchanged through every layer so that users can recognise them.
"""

from __future__ import annotations

TYPE = "tipo_veiculo"
CODE = "codigo_fipe"
MODEL = "nome_modelo"
BRAND = "nome_marca"
FUEL_NAME = "nome_combustivel"
FUEL_CODE = "sigla_combustivel"
MODEL_YEAR = "ano_modelo"
NEW_FLAG = "zero_km"
CENTS = "valor_centavos"
PRICE_TEXT = "valor_formatado"
MONTH = "mes_referencia"
YEAR = "ano_referencia"

# The twelve required Bronze columns, in source order.
BRONZE_COLUMNS = [
    TYPE, CODE, MODEL, BRAND, FUEL_NAME, FUEL_CODE,
    MODEL_YEAR, NEW_FLAG, CENTS, PRICE_TEXT, MONTH, YEAR,
]

# Columns that must never be null (every required column but the model year).
NON_NULL_COLUMNS = [c for c in BRONZE_COLUMNS if c != MODEL_YEAR]

# Grain of one price observation: one price per configuration per month.
GRAIN = [YEAR, MONTH, CODE, MODEL_YEAR, FUEL_CODE]

# Natural key of a vehicle configuration in the vehicle dimension.
NATURAL_KEY = [CODE, MODEL_YEAR, NEW_FLAG, FUEL_CODE]

# Vehicle labels taken from the newest observation of a natural key.
VEHICLE_LABELS = [BRAND, MODEL, TYPE, FUEL_NAME]

SOURCE_INDEX = "source_index"
REFERENCE_DATE = "data_referencia"
DATE_KEY = "date_key"
VEHICLE_KEY = "vehicle_key"

# Audit columns of the quarantine and duplicate tables.
REASONS = "dq_reasons"
SEVERITY = "dq_severity"
ACTION = "dq_action"
PROCESSED_AT = "dq_processed_at"

# Rule ids, severities and actions of the data-quality report, in report order.
RULES = [
    ("DQ-SCHEMA-001", "ERROR", "FAIL_PIPELINE"),
    ("DQ-NULL-001", "ERROR", "QUARANTINE"),
    ("DQ-NULL-002", "ERROR", "QUARANTINE"),
    ("DQ-TIME-001", "ERROR", "QUARANTINE"),
    ("DQ-TIME-002", "ERROR", "QUARANTINE"),
    ("DQ-CODE-001", "ERROR", "QUARANTINE"),
    ("DQ-PRICE-001", "ERROR", "QUARANTINE"),
    ("DQ-PRICE-002", "ERROR", "QUARANTINE"),
    ("DQ-DUP-001", "WARNING", "DEDUPLICATE"),
    ("DQ-GRAIN-001", "ERROR", "QUARANTINE"),
    ("DQ-FUEL-001", "ERROR", "QUARANTINE"),
]

# Order in which rule ids are listed in a quarantined row's reasons.
REASON_ORDER = [
    "DQ-NULL-001", "DQ-NULL-002", "DQ-TIME-001", "DQ-TIME-002", "DQ-CODE-001",
    "DQ-PRICE-001", "DQ-PRICE-002", "DQ-FUEL-001", "DQ-GRAIN-001",
]

# Portuguese month names, January to December.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Price bands: exclusive upper bound in reais (None = open), ordinal, label.
PRICE_BANDS = [
    (25_000, 1, "Até R$ 25 mil"),
    (50_000, 2, "R$ 25–50 mil"),
    (100_000, 3, "R$ 50–100 mil"),
    (200_000, 4, "R$ 100–200 mil"),
    (500_000, 5, "R$ 200–500 mil"),
    (1_000_000, 6, "R$ 500 mil–1 mi"),
    (None, 7, "Acima de R$ 1 mi"),
]

# Star tables as published, by table name.
GOLD_TABLES = ["dim_date", "dim_vehicle", "fct_fipe_prices"]
