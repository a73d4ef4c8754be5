import random
import statistics
from itertools import product

import pytest

from cellwave import BEV, Cycle, InputError
from cellwave.functions import literal, named, round_half_even, strip_text
from cellwave.operators.cleaning import drop_empty_columns, fill_blank, fill_zero
from cellwave.operators.components import connected_components
from cellwave.operators.joins import join_on, join_salted
from cellwave.operators.medians import median_and_mad
from cellwave.operators.reshape import build_scaffold
from cellwave.operators.running import rank_descending, running_sums
from cellwave.operators.sizing import collect_at_most
from cellwave.plans import steps
from cellwave.plans.analysis.areas import merge_regions
from cellwave.sources.tables import Tables
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def skewed_values():
    rng = random.Random(5)
    group_keys = ["hot"] * 6 + [None, None, "a", "b"]
    return [(rng.choice(group_keys), n, float(rng.randint(-9, 30))) for n in range(601)]


@pytest.fixture
def skewed(spark, skewed_values):
    return spark.createDataFrame(skewed_values, "label string, n int, value double")


def test_special_characters_are_preserved_in_literals_and_column_names(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\u0041",
        "a\nb",
        "`x`.y",
        "100% _",
        "*/ --",
        "\U0001d400",
    ]
    row = spark.range(1).select(*named({text: literal(text) for text in texts})).first()
    assert row.asDict() == {text: text for text in texts}
    assert spark.range(1).selectExpr(literal("${env:HOME}")).first()[0] == "${env:HOME}"


def test_round_half_even_matches_python_and_avoids_negative_zero(spark):
    values = [0.5, 1.5, 2.5, -0.5, -0.2, -1.5, 0.49999999999999994, 2.0**52 + 1, 1e300]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    rounded = [row[0] for row in df.selectExpr(round_half_even("x")).collect()]
    assert list(map(repr, rounded)) == [repr(float(round(value))) for value in values]


def test_strip_text_trims_unicode_whitespace(spark):
    texts = ["\t a \xa0b\xa0　\n", " ", "", "a" + " " * 200_000 + "b "]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_same_rows(
        df.selectExpr(strip_text("text")), [(text.strip(),) for text in texts]
    )


def test_fills_preserve_types_and_treat_non_finite_values_as_missing(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None), ("", float("-inf"), 2, None)],
        "`a.b` string, x double, n int, `no.value` string",
    )
    assert fill_zero(df).dtypes == df.dtypes
    assert_same_rows(fill_zero(df), [("0", 0.0, 0, "0"), ("", 0.0, 2, "0")])
    assert_same_rows(fill_blank(df), [("", "", "", ""), ("", "", "2", "")])
    assert drop_empty_columns(df).columns == ["a.b", "x", "n"]


def test_fill_blank_formats_numbers_without_scientific_notation(spark):
    numbers_df = spark.sql("SELECT 12345678D, 5e-4, -1e21, 0.1F, 0.1D + 0.2D")
    expected = ("12345678", "0.0005", "-1" + "0" * 21, "0.1", "0.30000000000000004")
    assert_same_rows(fill_blank(numbers_df), [expected])


def test_history_round_trips_through_strings(spark, awkward_dir):
    history_df = steps.values.null_non_finite(spark, awkward_dir)
    parsers = [str if dtype == "string" else float for _, dtype in history_df.dtypes]
    string_rows = steps.values.fill_blank(spark, awkward_dir).collect()
    assert all(None not in row for row in string_rows)
    assert_same_rows(
        [
            [parse(text) if text else None for parse, text in zip(parsers, row)]
            for row in string_rows
        ],
        [
            [None if value == "" else value for value in row]
            for row in history_df.collect()
        ],
    )


def test_drops_only_entirely_empty_columns(spark, awkward_dir):
    history_df = steps.values.null_non_finite(spark, awkward_dir)
    expected_df = history_df.drop("liquor_reported", "client_reported")
    actual_df = steps.columns.drop_empty_columns(spark, awkward_dir)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, skewed, as_if_large, how, match_nulls
):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "label string, found int")
    assert_same_rows(
        join_salted(skewed, lookup_df, ["label"], how, match_nulls=match_nulls),
        join_on(skewed, lookup_df, ["label"], how, match_nulls=match_nulls),
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=40).selectExpr("int(id < 0) AS key")
    joined_df = join_salted(duplicates_df, spark.range(3).toDF("key"), ["key"], "inner")
    partition_sizes_df = joined_df.groupBy(*named(task="spark_partition_id()")).count()
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(sizes) == 8000 and max(sizes) < 8000 / 3


def test_salting_is_deterministic_after_shuffle_output_loss(spark, skewed, as_if_large):
    lookup_df = spark.createDataFrame([("hot", 1)], "label string, found int")
    partitions_rdd = (
        join_salted(skewed.repartition("n"), lookup_df, ["label"])
        .select("n")
        .rdd.glom()
    )
    original_partitions = list(map(sorted, partitions_rdd.collect()))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert list(map(sorted, partitions_rdd.collect())) == original_partitions


@pytest.mark.parametrize("by", [["label"], []])
def test_running_sums_accumulate_across_range_partitions(
    skewed, skewed_values, as_if_large, by
):
    expected = []
    for label, n, value in skewed_values:
        group_rows = [row for row in skewed_values if not by or row[0] == label]
        running_total = sum(row[2] for row in group_rows if row[1] <= n)
        expected.append(
            (label, n, value, running_total, sum(row[2] for row in group_rows))
        )
    assert_same_rows(running_sums(skewed, ["n"], {"so_far": "value"}, by), expected)


def test_ties_share_a_rank(skewed, skewed_values, as_if_large):
    expected = [
        (n, 1 + sum(row[0] == label and row[2] > value for row in skewed_values))
        for label, n, value in skewed_values
    ]
    assert_same_rows(
        rank_descending(skewed, "value", ["label"]).select("n", "rank"), expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_medians_are_exact(spark, skewed_values, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = skewed_values + [("one", 0, 4.0), ("two", 0, 1.0), ("two", 0, 4.0)]
    expected = []
    for label in {row[0] for row in rows}:
        group_values = [row[2] for row in rows if row[0] == label]
        median = statistics.median(group_values)
        mad = statistics.median(abs(value - median) for value in group_values)
        expected.append((label, median, len(group_values), mad))
    df = spark.createDataFrame(rows, "label string, n int, value double")
    assert_same_rows(median_and_mad(df, "value", ["label"]), expected)


def test_scaffold_matches_cartesian_product_across_multiple_blocks(spark):
    left_values = [None, "a", "a"]
    right_values = [None, *range(25)]
    left_df = spark.createDataFrame([(value,) for value in left_values], "l string")
    right_df = spark.createDataFrame([(value,) for value in right_values], "r int")
    assert_same_rows(
        build_scaffold(left_df, right_df, block_size=4),
        product(left_values, right_values),
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, as_if_large
):
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1000, n) for n in range(1001, 1200)]
    degenerate_edges = [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges + degenerate_edges, "a int, b int"
    )

    components_df = connected_components(edges_df, edges_per_task=10)

    members_df = components_df.groupBy("component").agg(
        *named(nodes="sort_array(collect_list(node))")
    )
    expected = [range(401), range(1000, 1200), (2000, 2001)]
    assert_same_rows(members_df.select("nodes"), [(list(nodes),) for nodes in expected])


def test_merge_regions_matches_sql_using_only_graph_contraction(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    areas_df = merge_regions(tables.read("geo_map"), tables.estimates, edges_per_task=0)
    assert_matches_sql(areas_df, "linked_regions", awkward_dir)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(InputError, match="more than 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_measure_names_match_cycle_name_case():
    assert Cycle("w8910").measures == ["w8910_ue_all", "bev_w8910", "tob_w8910"]
    assert Cycle("W8910").measures == ["W8910_UE_all", "Bev_W8910", "Tob_W8910"]


@pytest.mark.parametrize(
    ("name", "handlers"), [("", ()), (" W1", ()), ("W1", (BEV, BEV))]
)
def test_invalid_cycle_is_rejected(name, handlers):
    with pytest.raises(InputError):
        Cycle(name, handlers)
