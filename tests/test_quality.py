from collections import Counter

import pytest

from cellwave.plans.quality import code_suggestions, estimate_quarantine
from tests.support.compare import assert_same_rows
from tests.support.tables import estimate, make_mapping_tables, read_table, write_tables


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current_row = [i]
        for j, char_b in enumerate(b):
            current_row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_suggestions_match_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mappings = [
        (row["row_no"], row["outlet_code"], row["outlet_label"])
        for row in read_table(data_dir, "map_sheet")
        if None not in (row["outlet_code"], row["outlet_label"])
    ]
    name_counts = Counter(
        row["outtypenm"] for row in read_table(data_dir, "outlet_estimates")
    )
    expected = []
    for name in name_counts.keys() - {None, *(code for _, code, _ in mappings)}:
        distance, _, *best_match = min(
            (edit_distance(name.strip(" ").lower(), row[1].strip(" ").lower()), *row)
            for row in mappings
        )
        expected.append(
            (
                name,
                name_counts[name],
                *([*best_match, distance] if distance <= 2 else [None] * 3),
            )
        )
    assert_same_rows(code_suggestions(spark, data_dir), expected)


def test_suggestions_count_code_points_and_break_ties_by_mapping_order(spark, tmp_path):
    names = ["BAR", " café ", "CAF\U0001d400\U0001d400", "BAZAARS", "", "BAT"]
    data_dir = write_tables(
        tmp_path,
        outlet_estimates=[estimate(outtypenm=name) for name in names],
        **make_mapping_tables(
            outlet=[
                ("BAY", "1"),
                ("BAT", "2"),
                ("BAR", None),
                ("CAFÉ", "3"),
                ("XY", "4"),
            ]
        ),
    )
    assert_same_rows(
        code_suggestions(spark, data_dir).select(
            "outtypenm", "suggested_code", "edit_distance"
        ),
        [
            ("BAR", "BAY", 1),
            (" café ", "CAFÉ", 0),
            (names[2], "CAFÉ", 2),
            ("BAZAARS", None, None),
            ("", "XY", 2),
        ],
    )


def test_quarantine_writes_each_estimate_unchanged_to_exactly_one_table(
    spark, awkward_dir, destination
):
    estimate_quarantine(spark, awkward_dir, destination.folder)
    valid_df = destination.snapshot("sound_estimates").read()
    quarantined_df = destination.snapshot("quarantined_estimates").read()
    source_df = spark.read.parquet(f"{awkward_dir}/outlet_estimates.parquet")

    combined_df = valid_df.union(quarantined_df.drop("reasons"))
    assert 0 < valid_df.count() < combined_df.count() == source_df.count()
    assert combined_df.exceptAll(source_df).isEmpty()
