"""Core warehouse table definitions, by layer."""

from rosterlake import schemas
from rosterlake.sources.tables import TableSpec

# In addition to raw, bronze, silver and gold, there are layers for audit results, job metadata and trained models.
AUDIT = "audit"
CONTROL = "control"
LEARNED = "learned"
LAYERS = ("raw", "bronze", "silver", "gold", AUDIT, CONTROL, LEARNED)

EXTRACT_RUNS = TableSpec(CONTROL, "extract_runs", schemas.EXTRACT_RUNS)
LANDING = TableSpec("raw", "player_data", schemas.LANDING)
BRONZE = TableSpec("bronze", "bronze_player_data", schemas.BRONZE)
STAGING = TableSpec("silver", "stg_player_data", schemas.STAGING)
INCREMENTAL = TableSpec(
    "silver", "player_data_incremental", schemas.STORED_PLAYERS, key=("player_id",)
)
HISTORY = TableSpec(
    "silver",
    "player_status_snapshot",
    schemas.STATUS_HISTORY,
    key=("player_id",),
    replaceable="valid_to IS NULL",
)
DIMENSION = TableSpec("gold", "dim_players", schemas.DIMENSION)
EXCEPTIONS = TableSpec("gold", "player_compliance_exceptions", schemas.EXCEPTIONS)
CITY_MART = TableSpec("gold", "mart_players_por_ciudad", schemas.CITY_MART)

MODEL_TABLES = (BRONZE, STAGING, INCREMENTAL, DIMENSION, EXCEPTIONS, CITY_MART)
CORE_TABLES = (EXTRACT_RUNS, LANDING, *MODEL_TABLES, HISTORY)
