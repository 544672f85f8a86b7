"""Tests for CSV record splitting and field counting. The malformed records are synthetic."""

from itertools import product

from rosterlake.functions.csv_records import field_count, split_records
from tests.support import evaluate_column_function


def split_records_reference(text: str) -> list[str]:
    records, state = [""], "field start"
    for character in text:
        records[-1] += character
        if state == "quoted":
            state = "after quote" if character == '"' else "quoted"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            state = "field start" if character in ",\n" else "plain"
            if character == "\n":
                records.append("")
    return [record for record in records if record]


def test_split_records_matches_reference_for_all_short_inputs(spark):
    texts = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"\n', repeat=length)
    ]
    assert evaluate_column_function(spark, split_records, texts) == {
        text: split_records_reference(text) for text in texts
    }


def test_field_count_counts_only_well_formed_records(spark):
    expected = {
        "": 1,
        ",": 2,
        "a,b,": 3,
        '"a,b",c': 2,
        '"a""b","x\ny"': 2,
        '"a\\",b': 2,
        '""': 1,
    }
    expected |= dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a" ', '"a\\"b"', '"""'])
    assert evaluate_column_function(spark, field_count, expected) == expected


def test_large_fields_do_not_overflow_stack(spark):
    record = '"' + 'ab""\n,' * 200_000 + '",' + "x," * 100_000
    assert evaluate_column_function(spark, field_count, [record]) == {record: 100_002}
    assert evaluate_column_function(spark, split_records, [record]) == {
        record: [record]
    }
