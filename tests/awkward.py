"""Small input tables covering the edge cases that the schemas allow. All values are synthetic.

Values are drawn from short lists to produce many combinations of ties, duplicates and nulls. Timestamps fall on the
boundaries used by the jobs or one microsecond to either side. One hot key accounts for a third of the rows in each
keyed table.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from rosterlake import schemas
from rosterlake.plans.clocks import AS_OF, DAILY_RUNS, PERIODIC_RUNS

HOT_ID = "7"
IDS = [" 1", "1 ", *map(str, range(1, 150))]

_TICK = timedelta(microseconds=1)
_DURATIONS = [
    timedelta(0),
    timedelta(minutes=5),
    timedelta(minutes=10),
    timedelta(hours=6),
    timedelta(days=2),
]
OFFSETS = [
    sign * duration + ticks * _TICK
    for duration in _DURATIONS
    for sign in (1, -1)
    for ticks in (-1, 0, 0, 1)
]

# 02:30 on 9 March 2025 does not exist in the test session's time zone (daylight saving gap).
HISTORY_TIMES = [
    datetime(2024, 9, 20),
    datetime(2024, 11, 1),
    datetime(2024, 12, 1),
    datetime(2025, 3, 9, 2, 30),
]
HISTORY_TIMES += [datetime(2024, 11, 2), datetime(2024, 11, 8), datetime(2025, 4, 1)]

DROPS = [
    f"landing/players/dwh_player_{run_time:%Y%m%d_%H%M%S}" for run_time in PERIODIC_RUNS
]
FILES = [f"{drop_dir}/part-{index}.csv" for drop_dir in DROPS for index in range(2)]
FILES += [
    "landing/players/by hand/fix 100%+ñ.csv",
    "landing/players/dwh_player_20251301_000000/a.csv",
    "loose.csv",
]
OTHER_OBJECTS = [
    "landing/players/a.CSV",
    "landing/players/a.csv.tmp",
    "landing/players_old/a.csv",
]
HIDDEN_FILES = ["landing/players/_manual.csv", "landing/players/.fix/at 10:30.csv"]

TEXT_VALUES = {
    "db": ["core_a", "core_a", None],
    "alias": ["ana", "ana", "ana", "", None],
    "type": ["ONLINE", "VIP", None],
    "regulatory_status": ["ABIERTO"] * 4
    + ["BLOQUEADO", "SUSPENDIDO", "CERRADO", "NO_ACTIVADO", "abierto", "", None],
    "first_name": ["Ana", " ANA ", "Anna", "Añá", "A😀a", "Bo", " ", None],
    "last_name": ["Quispe", "Quispes", "Kispe", "Li", "", None],
    "gender": ["MALE", "FEMALE", "UNDEFINED", "X", None],
    "address": [
        "Calle 1",
        'Av. "Sol", 2',
        "two\nlines",
        "back\\slash\\",
        " padded ",
        "x" * 5000,
        None,
    ],
    "city": [
        "Alba",
        "Alba",
        " ALBA ",
        "Cañete",
        "Can\u0303ete",
        "Zaña",
        "Ica",
        "",
        None,
    ],
    "state": ["Norte", "Sur", None],
    "province": ["Alta", "Baja", None],
    "source_tag": ["ads", " ADS", "blog", "", None],
    "currency": ["PEN", "PEN", "PEN", "USD", "USD", "usd", "PEN ", None],
    "national_id_type": ["DNI", "EXTRANJERIA", "PASAPORTE", "RUC", None],
    "email": [f"p{n}@mail.example" for n in range(150)]
    + [" P1@Mail.Example ", "a@bxcom", "a@b.pe\n", "x", None] * 6,
    "phone": [f"+999 {n}" for n in range(300)] + ["000", "999-1", "", None] * 20,
    "national_id": [f"d{n}" for n in range(60)]
    + ["D-1", " d 1", "0000", " ", "", None] * 5,
}
UNTYPED_VALUES = {
    "birth_date": [
        "1990-05-12",
        "05/12/1990",
        " 12-may-1990",
        "1985-01-01",
        "2007-12-31",
        "2008-02-29",
        "1900-01-01",
    ]
    + ["2030-01-01", "1990", "0000-00-00", "", None],
    "created_date": [
        "2025-01-01",
        "2025-03-09T02:30:00.5Z",
        "2025-03-30 00:00:00-05:00",
        "2025-05-30 00:00:00",
    ]
    + [
        "2025-06-30 23:59:59.999999",
        "2025-07-01 00:00:00",
        "2026-02-28 12:00:00",
        "soon",
        None,
    ],
    "verified": ["true", " YES ", "on", "false", "0", "si", "", None],
}

RULES = [
    {"rule_kind": "not_null", "column_name": "id"},
    {
        "rule_kind": "unique",
        "column_name": "email",
        "where_column": "type",
        "where_value": "VIP",
        "severity": "warn",
    },
    {
        "rule_kind": "accepted_values",
        "column_name": "currency",
        "accepted": ["PEN", None, "USD"],
        "severity": "WARN",
    },
    {"rule_kind": "accepted_values", "column_name": "gender", "accepted": []},
    {"rule_kind": "accepted_values", "column_name": "gender"},
    {
        "rule_kind": "accepted_range",
        "column_name": "id",
        "min_value": 5,
        "max_value": 100,
    },
    {"rule_kind": "accepted_range", "column_name": "id"},
    {
        "rule_kind": "match_regex",
        "column_name": "email",
        "pattern": "x|[a-z0-9]+@[a-z.]+",
    },
    {"rule_kind": "match_regex", "column_name": "email"},
    {"rule_kind": "not_null", "column_name": "alias", "where_column": "db"},
    {
        "rule_kind": "not_null",
        "column_name": "alias",
        "where_column": "missing",
        "where_value": "x",
    },
    {"rule_kind": "not_null", "column_name": "_loaded_at"},
    {"rule_kind": "not_null", "column_name": "ID"},
    {"rule_kind": "sorted", "column_name": "id"},
    {
        "rule_kind": "accepted_range",
        "column_name": "edad_al_registro",
        "min_value": -1,
        "max_value": 30,
    },
    {
        "rule_kind": "accepted_values",
        "column_name": "verified",
        "accepted": ["true", "no"],
    },
    {"rule_kind": "match_regex", "column_name": "birth_date", "pattern": "19..-..-.."},
    {
        "rule_kind": "unique",
        "column_name": "status_code",
        "where_column": "currency_code",
        "where_value": "4",
    },
    {
        "rule_kind": "not_null",
        "column_name": "city",
        "where_column": "id",
        "where_value": "7",
    },
]


class _EdgeCaseGenerator(Random):
    def values(self, choices: dict[str, list]) -> dict:
        return {name: self.choice(options) for name, options in choices.items()}

    def player(self) -> str:
        return HOT_ID if self.random() < 1 / 3 else self.choice(IDS)

    def near(self, timestamps) -> datetime:
        return self.choice(timestamps) + self.choice(OFFSETS)

    def mostly(self, value, rare_value=None):
        return value if self.random() < 0.93 else rare_value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def typed_values(self, sign_up_times) -> dict:
        return self.values(TEXT_VALUES) | {
            "birth_date": self.choice(
                [
                    date(1990, 5, 12),
                    date(1990, 5, 12),
                    date(2010, 1, 1),
                    date(1, 1, 1),
                    None,
                ]
            ),
            "created_date": self.mostly(self.near(sign_up_times)),
            "verified": self.choice([True, False, None]),
        }

    def landing_rows(self) -> list[dict]:
        base_values = {id: self.values(TEXT_VALUES | UNTYPED_VALUES) for id in IDS}
        rows = {}
        for _ in range(700):
            id, loaded_at = self.player(), (
                self.near(PERIODIC_RUNS) if self.random() < 0.98 else None
            )
            changes = dict(
                self.sample(
                    list(self.values(TEXT_VALUES | UNTYPED_VALUES).items()),
                    self.choice([0, 0, 1, 5]),
                )
            )
            # Null IDs fail the data tests, so generate them only in later loads to avoid blocking the earlier runs.
            is_after_cutoff = loaded_at and loaded_at > datetime(2025, 6, 10)
            row = (
                base_values[id]
                | changes
                | {
                    "id": (
                        self.mostly(id, self.choice([None, ""]))
                        if is_after_cutoff
                        else id
                    )
                }
            )
            row |= {
                "_file_name": self.choice(FILES),
                "_file_row": self.randrange(1, 30),
            }
            for load_time in (loaded_at, self.mostly(loaded_at, self.near([AS_OF]))):
                rows.setdefault(
                    (row["_file_name"], row["_file_row"], load_time),
                    row | {"_loaded_at": load_time},
                )
        return self.with_copies(list(rows.values()))

    def source_users(self) -> list[dict]:
        accounts = (
            self.typed_values(
                [*DAILY_RUNS, *DAILY_RUNS, *PERIODIC_RUNS, *HISTORY_TIMES[-4:]]
            )
            | {
                "id": str(user_id),
                "company": self.mostly("OLI", self.choice(["oli", None])),
            }
            for user_id in range(30, 260)
        )
        return [
            {schemas.SOURCE_NAMES.get(name, name): value for name, value in row.items()}
            for row in accounts
        ]

    def stored_players(self) -> list[dict]:
        rows = [
            self.typed_values(HISTORY_TIMES)
            | {
                "player_id": self.mostly(self.player()),
                "_file_name": self.choice(FILES),
                "_loaded_at": self.mostly(self.near(PERIODIC_RUNS[:2])),
            }
            for _ in range(180)
        ]
        return self.with_copies(rows)

    def versions(self) -> list[dict]:
        rows = []
        for _ in range(130):
            player_id, start = self.mostly(self.player()), self.near(HISTORY_TIMES)
            tracked = {
                name: value
                for name, value in self.typed_values([start]).items()
                if name != "created_date"
            }
            for _ in range(self.randrange(1, 5)):
                end = start + timedelta(days=self.choice([-1, 0, 1, 1, 7, 30]))
                tracked |= self.mostly(
                    {},
                    {
                        "regulatory_status": self.choice(
                            TEXT_VALUES["regulatory_status"]
                        )
                    },
                )
                interval = {
                    "valid_from": self.mostly(start),
                    "valid_to": self.choice([end, end, end, None]),
                }
                rows.append(
                    tracked
                    | interval
                    | {
                        "player_id": player_id,
                        "scd_id": f"v{len(rows)}",
                        "_loaded_at": start,
                    }
                )
                start = end
        return self.with_copies(rows)

    def runs(self) -> list[dict]:
        start_times = [self.near(PERIODIC_RUNS[:-1]) for _ in range(40)]
        return [
            {
                "run_id": run_id,
                "run_kind": "scheduled",
                "started_at": start,
                "finished_at": self.mostly(
                    self.near(PERIODIC_RUNS)
                    - timedelta(minutes=self.choice([0, 7, 60]))
                ),
                "window_start": start,
                "window_end": start + timedelta(days=self.choice([-1, 0, 2, 2, 11])),
                "run_status": self.choice(["SUCCEEDED"] * 5 + ["FAILED", "succeeded"]),
                "output_path": self.choice([*DROPS, "landing/players/empty", "", None]),
            }
            for run_id, start in enumerate(start_times)
        ]

    def notices(self) -> list[dict]:
        rows = [
            {
                "notice_id": notice_id,
                "event_time": self.near(PERIODIC_RUNS),
                "event_name": self.mostly("ObjectCreated:Put", "ObjectRemoved:Delete"),
                "object_key": self.choice(
                    [*FILES[1:], *OTHER_OBJECTS, "landing/players/lost.csv"]
                ),
            }
            for notice_id in range(90)
        ]
        return self.with_copies(rows)

    def manifest(self) -> list[dict]:
        return [
            {
                "entry_id": entry_id,
                "file_name": self.choice([*FILES[1:], "landing/players/lost.csv"]),
                "written_at": self.choice(PERIODIC_RUNS[:2]),
                "record_count": self.choice([None, -1, 0, 1, 3, 20, 29, 64, 200]),
            }
            for entry_id in range(70)
        ]

    def record(self) -> str:
        values = self.values(TEXT_VALUES | UNTYPED_VALUES) | {"id": self.player()}
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            values.get(name) for name in schemas.BUSINESS_COLUMNS
        )
        return buffer.getvalue().removesuffix("\r\n")

    def landing_lines(self) -> list[dict]:
        rows = []
        for name in FILES + OTHER_OBJECTS + HIDDEN_FILES:
            valid = self.record()
            malformed = [
                "",
                "a,b",
                valid + ",",
                'stray"' + "," * 23,
                '"after"quote' + "," * 23,
            ]
            body = self.sample(
                [valid, valid, *(self.record() for _ in range(6)), *malformed],
                self.choice([0, 6, 13]),
            )
            truncated = self.choice([[], [], ["," * 23 + '"cut off']])
            records = [",".join(schemas.BUSINESS_COLUMNS), *body, *truncated]
            rows += [
                {"file_name": name, "line_no": n, "line_text": text}
                for n, text in enumerate(records, start=1)
            ]
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "player_raw": generator.landing_rows(),
        "source_users": generator.source_users(),
        "player_stored": generator.stored_players(),
        "status_history": generator.versions(),
        "extract_runs": generator.runs(),
        "file_notices": generator.notices(),
        "landing_lines": generator.landing_lines(),
        "check_rules": [
            rule | {"rule_id": rule_id} for rule_id, rule in enumerate(RULES)
        ],
        "file_manifest": generator.manifest(),
    }
