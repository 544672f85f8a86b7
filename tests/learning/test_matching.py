"""Test entity resolution accuracy on synthetic accounts whose ground truth is hidden from the model."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

from rosterlake.learning import matching
from rosterlake.plans import models
from tests.support import assert_rows_equal, landing_rows, load, table


def generate_accounts(num_people: int) -> list[dict]:
    """Generate synthetic accounts with IDs of the form ``<person>-<number>``.

    Every fifth person shares a household with the previous one. About a third of the accounts share one phone number.
    """
    rng, accounts, person = Random(10), [], {}

    def random_word(length: int) -> str:
        return "".join(rng.choices("abcdefghilmnoprstu", k=length))

    def add_typo(text: str) -> str:
        position = rng.randrange(len(text))
        return text[:position] + "x" + text[position + 1 :]

    first_names = [random_word(6) for _ in range(80)]
    last_names = [random_word(9) for _ in range(300)]
    for person_index in range(num_people):
        household = {
            "last_name": rng.choice(last_names),
            "address": random_word(14),
            "phone": str(rng.randrange(10**9)),
        }
        person = (
            {name: person[name] for name in household}
            if person_index % 5 == 4
            else household
        ) | {
            "first_name": rng.choice(first_names),
            "birth_date": str(date(1960, 1, 1) + timedelta(rng.randrange(15_000))),
            "national_id": str(rng.randrange(10**7, 10**8)),
            "email": f"{random_word(10)}@mail.example",
        }
        for account_index in range(rng.choice([1] * 8 + [2, 3])):
            details = person | ({"phone": "999111111"} if rng.random() < 1 / 3 else {})
            if account_index:
                typo_field = rng.choice(["first_name", "last_name", "address"])
                null_field = rng.choice(list(person))
                details |= {
                    "email": f"{random_word(10)}@mail.example",
                    typo_field: add_typo(person[typo_field]),
                    null_field: None,
                }
            accounts.append(load(f"{person_index}-{account_index}", **details))
    return accounts


def get_pairs_within_groups(assignments: list[tuple[str, str]]) -> set[tuple[str, str]]:
    members = defaultdict(list)
    for account, group in sorted(assignments):
        members[group].append(account)
    return {pair for accounts in members.values() for pair in combinations(accounts, 2)}


def test_matches_duplicate_accounts_with_typos_without_merging_relatives(
    spark, warehouse
):
    accounts = generate_accounts(2000)
    persons_df = matching.resolve_persons(
        warehouse, models.build_current_players(landing_rows(spark, *accounts))
    )
    predicted_pairs = get_pairs_within_groups(
        persons_df.select("player_id", "person_id").collect()
    )
    true_pairs = get_pairs_within_groups(
        [(account["id"], account["id"].partition("-")[0]) for account in accounts]
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.97
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.95


def make_profiles_df(spark, values: dict[str, list]):
    schema = ", ".join(f"{name} string" for name in ["player_id", *matching.FIELDS])
    return table(spark, schema, [(id, *row) for id, row in values.items()])


def test_candidate_pairs_include_all_pairs_in_small_blocks(spark):
    rng = Random(11)
    rows = {
        tuple(rng.choice(["a", "a", "b", "c", None]) for _ in matching.FIELDS): None
        for _ in range(70)
    }
    values = {f"{i:02}": row for i, row in enumerate(rows)}
    pairs = set(
        matching.generate_candidate_pairs(
            make_profiles_df(spark, values), max_block=4
        ).collect()
    )

    def get_matching_fields(left: str, right: str) -> set[int]:
        return {
            field
            for field, value in enumerate(values[left])
            if value and value == values[right][field]
        }

    for left, right in combinations(values, 2):
        shared_fields = get_matching_fields(left, right)
        if (
            len(shared_fields) >= 2
            and sum(
                shared_fields <= get_matching_fields(left, other) for other in values
            )
            <= 4
        ):
            assert (left, right) in pairs


def test_oversized_block_yields_linear_pair_count_and_keeps_typo_match(spark):
    rng = Random(12)
    values = {
        f"{i:04}": [f"{rng.getrandbits(48):x}" for _ in matching.FIELDS]
        for i in range(3000)
    }
    for row in list(values.values())[::3]:
        row[2:4] = ["999111111", "callcentre"]
    values["typos"] = [
        value if field in (2, 3) else value[1:]
        for field, value in enumerate(values["2997"])
    ]
    pairs = set(
        matching.generate_candidate_pairs(make_profiles_df(spark, values)).collect()
    )
    assert ("2997", "typos") in pairs and len(pairs) < 1100


def generate_same_name_accounts(num_accounts: int) -> dict[str, dict]:
    """Generate accounts for unrelated people with the same first name and birth date."""
    rng = Random(13)
    shared_fields = {"first_name": "rosario", "birth_date": "1988-03-14"}
    return {
        f"{n:03}": {name: f"{rng.getrandbits(48):x}" for name in matching.FIELDS}
        | shared_fields
        for n in range(num_accounts)
    }


def collect_candidate_pairs(spark, accounts: dict[str, dict]) -> set[tuple[str, str]]:
    values = {
        id: [account[field] for field in matching.FIELDS]
        for id, account in accounts.items()
    }
    return set(
        matching.generate_candidate_pairs(make_profiles_df(spark, values)).collect()
    )


def test_oversized_block_keeps_fuzzy_matches_on_long_or_frequent_values(spark):
    accounts = generate_same_name_accounts(80)
    street = "".join(Random(14).choices("abcdefgh", k=4000))
    fuzzy_matches = {
        ("010", "011"): ("last_name", "quispemamani", "quizpemamany"),
        ("012", "013"): ("email", "rq@m.example", "rq88@m.example"),
        ("014", "015"): ("address", f"x{street}", f"{street}y"),
    }
    for (left, right), (field, *spellings) in fuzzy_matches.items():
        accounts[left][field], accounts[right][field] = spellings
    for i in range(30, 80):
        accounts[f"{i:03}"]["last_name"] = "gonzales" if i < 55 else "gonzalez"
    pairs = collect_candidate_pairs(spark, accounts)
    assert fuzzy_matches.keys() <= pairs and ("020", "021") not in pairs
    assert {
        (f"{left:03}", f"{right:03}")
        for left in range(30, 55)
        for right in range(55, 80)
    } <= pairs


def test_oversized_block_pairs_accounts_that_differ_only_by_nulls(spark):
    accounts = generate_same_name_accounts(30)
    accounts["010"] |= dict.fromkeys(["document", "email"])
    accounts["011"] |= dict.fromkeys(["phone", "address", "last_name"])
    assert ("010", "011") in collect_candidate_pairs(spark, accounts)


def test_matches_are_unaffected_by_lower_id_relative_or_shuffle_partitions(
    spark, warehouse, configure
):
    household = {
        "last_name": "Quispe Mamani",
        "address": "Av. del Sol 1234",
        "phone": "987654321",
    }
    person = {
        "first_name": "Rosario",
        "birth_date": "1988-03-14",
        "national_id": "45871236",
        "email": "rq@m.example",
    }
    typos = {
        "first_name": "Rosaria",
        "birth_date": "1988-03-15",
        "national_id": "45871237",
        "email": "rqq@m.example",
    }
    relative = {
        "first_name": "Hugo",
        "birth_date": "1960-11-02",
        "national_id": "10293847",
        "email": "hugo@pe.example",
    }
    family = [
        load(id, **household, **details)
        for id, details in {"a": relative, "b": person, "c": typos}.items()
    ]
    staging_df = models.build_current_players(
        landing_rows(spark, *generate_accounts(400), *family)
    )
    results = []
    for num_partitions in (2, 150):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(matching.resolve_persons(warehouse, staging_df).collect())
    assert_rows_equal(*results)
    assert {("a", "a"), ("b", "b"), ("c", "b")} <= {row[:2] for row in results[0]}
