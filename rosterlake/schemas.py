"""Explicit schemas for the input tables and models. The warehouse never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def build_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order. Columns are strings unless overridden in ``types``."""
    return StructType([StructField(name, types.get(name, TEXT)) for name in names])


# Account columns, in the field order of a CSV drop.
BUSINESS_COLUMNS = """
    db id alias type regulatory_status first_name last_name middle_name birth_date gender email phone
    address city state province created_date source_tag currency verified national_id nationality
    external_id national_id_type
""".split()

# Lineage columns identifying a landing row's load and CSV record. Rows that match on all of them are duplicates.
PROVENANCE_COLUMNS = ["_file_name", "_loaded_at", "_file_row"]

# Columns tracked in the status history.
TRACKED_COLUMNS = ["alias", "regulatory_status", "verified", "city"]

# Maps renamed warehouse columns to their names in the operational source table.
SOURCE_NAMES = {
    "id": "user_id",
    "birth_date": "birthday",
    "phone": "mobile",
    "source_tag": "affiliate_tag",
}

# Standard column types, used from the bronze layer onward.
_TYPES = {
    "birth_date": DATE,
    "created_date": TIME,
    "verified": BOOLEAN,
    "_loaded_at": TIME,
    "_file_row": BIGINT,
    "national_id_type_code": INT,
    "currency_code": INT,
    "status_code": INT,
    "gender_code": INT,
    "edad_al_registro": INT,
    "flag_email_invalido": BOOLEAN,
    "flag_fecha_futura": BOOLEAN,
    "flag_menor_de_edad": BOOLEAN,
    "flag_sin_documento_identidad": BOOLEAN,
    "dias_como_jugador": INT,
    "total_jugadores": BIGINT,
    "jugadores_verificados": BIGINT,
    "promedio_dias_como_jugador": DOUBLE,
    "updated_at": TIME,
    "valid_from": TIME,
    "valid_to": TIME,
}


def build_typed_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Like ``build_schema``, but known columns default to their standard warehouse types."""
    return build_schema(names, **(_TYPES | types))


SOURCE_USERS = build_typed_schema(
    [*(SOURCE_NAMES.get(name, name) for name in BUSINESS_COLUMNS), "company"],
    birthday=DATE,
)
EXTRACT = build_typed_schema(BUSINESS_COLUMNS)
CSV_RECORD = build_schema(BUSINESS_COLUMNS)
LANDING = build_schema(
    BUSINESS_COLUMNS + PROVENANCE_COLUMNS, _loaded_at=TIME, _file_row=BIGINT
)
BRONZE = build_typed_schema(LANDING.names)
STORED_PLAYERS = build_typed_schema(
    ["player_id", *(name for name in BRONZE.names if name not in ("id", "_file_row"))]
)
STAGING = build_typed_schema("""
    player_id db alias type regulatory_status national_id_type_code currency_code status_code gender_code
    first_name last_name middle_name birth_date email phone address city state province created_date
    source_tag verified national_id nationality external_id _file_name _loaded_at edad_al_registro
    flag_email_invalido flag_fecha_futura flag_menor_de_edad flag_sin_documento_identidad
    """.split())
DIMENSION = build_typed_schema("""
    player_id db alias first_name last_name email city state province currency_code national_id_type_code
    status_code gender_code regulatory_status verified created_date dias_como_jugador
    """.split())
EXCEPTIONS = build_typed_schema("""
    player_id alias first_name last_name birth_date edad_al_registro national_id national_id_type_code
    regulatory_status created_date flag_menor_de_edad flag_sin_documento_identidad
    """.split())
CITY_MART = build_typed_schema(
    "city currency_code total_jugadores jugadores_verificados promedio_dias_como_jugador".split()
)
STATUS_HISTORY = build_typed_schema(
    [
        "player_id",
        *TRACKED_COLUMNS,
        "_loaded_at",
        "scd_id",
        "updated_at",
        "valid_from",
        "valid_to",
    ]
)
LANDING_LINES = build_schema(["file_name", "line_no", "line_text"], line_no=BIGINT)
FILE_NOTICES = build_schema(
    "notice_id event_time event_name object_key size_bytes".split(),
    notice_id=BIGINT,
    event_time=TIME,
    size_bytes=BIGINT,
)
EXTRACT_RUNS = build_schema(
    "run_id run_kind started_at finished_at window_start window_end run_status output_path".split(),
    run_id=BIGINT,
    started_at=TIME,
    finished_at=TIME,
    window_start=TIME,
    window_end=TIME,
)
CHECK_RULES = build_schema(
    "rule_id column_name rule_kind accepted min_value max_value pattern where_column where_value severity".split(),
    rule_id=BIGINT,
    accepted=ArrayType(TEXT),
    min_value=BIGINT,
    max_value=BIGINT,
)
MODEL_RULES = StructType([StructField("model", TEXT), *CHECK_RULES])
FILE_MANIFEST = build_schema(
    "entry_id file_name written_at record_count".split(),
    entry_id=BIGINT,
    written_at=TIME,
    record_count=BIGINT,
)
