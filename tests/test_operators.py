"""Compare operators with brute-force results, using a skewed key that spans several partitions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from haulyard.operators.expectations import RuleValidator, RuleSet, rule_report
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize, get_checkpoint_dir
from haulyard.operators.ordered import (
    SLICE,
    SLICE_ROWS_SETTING,
    asof_join,
    sort_into_slices,
    with_preceding_max,
    with_row_number,
    with_running_totals,
)
from haulyard.operators.ranking import top_per_key
from haulyard.operators.versions import join_all_versions, join_one_version
from tests.support import assert_rows_equal, create_df, get_physical_plan

RULES = RuleSet(
    "things", drop={"positive": "n > 0", "small": "n < 9"}, warn={"even": "n % 2 = 0"}
)


def generate_skewed_rows(n_rows, seed):
    """Generate (id, key, time, value) rows with one hot key and many tied times."""
    rng = random.Random(seed)
    keys = ["hot"] * 9 + ["a", "z", None]
    return [
        (
            n,
            rng.choice(keys),
            rng.choice([None, *range(40)]),
            rng.choice([None, n % 97]),
        )
        for n in rng.sample(range(n_rows), n_rows)
    ]


@pytest.fixture(params=["spark", "spread_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_row_numbers_are_consecutive_and_ordered(session):
    df = create_df(session, [(n,) for n in [*range(500, 0, -1), None]], "n int")
    expected = [(1, None), *((n + 1, n) for n in range(1, 501))]
    assert_rows_equal(with_row_number(df, ["n"], "number"), expected)


def test_hot_key_is_split_into_balanced_slices(spread_spark):
    df = spread_spark.range(4000).withColumn("key", lit("hot"))
    sizes = sort_into_slices(df, ["key"], ["id"]).groupBy(SLICE).count().collect()
    assert len(sizes) >= 4 and max(size for _, size in sizes) < 1600


@pytest.mark.parametrize("n_rows", [2000, 6000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "250")
    sliced_df = sort_into_slices(
        session.range(n_rows).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    totals_df = with_running_totals(sliced_df, found=col("id"))
    maxima_df = with_preceding_max(sliced_df, ["key"], found=col("id"))
    expected_totals = [n * (n + 1) // 2 for n in range(n_rows)]
    expected_maxima = [None, *range(n_rows - 1)]
    for result_df, expected in (
        (totals_df, expected_totals),
        (maxima_df, expected_maxima),
    ):
        rows = sorted(
            result_df.select(
                "id", "found", spark_partition_id().alias("task")
            ).collect()
        )
        assert [row.found for row in rows] == expected
        assert max(Counter(row.task for row in rows).values()) < 500


def test_preceding_max_spans_slices_and_resets_per_key(session):
    rows = generate_skewed_rows(400, seed=1)
    df = create_df(session, rows, "id int, key string, t int, v int")
    sliced_df = sort_into_slices(df, ["key"], ["id"])
    expected = [
        (
            n,
            max(
                (v for m, k, _, v in rows if k == key and m < n and v is not None),
                default=None,
            ),
        )
        for n, key, _, _ in rows
    ]
    assert_rows_equal(
        with_preceding_max(sliced_df, ["key"], top=col("v")).select("id", "top"),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_row_excluding_exact_matches(session, forward):
    left_rows = generate_skewed_rows(300, seed=2)
    right_rows = generate_skewed_rows(40, seed=3)

    def find_nearest_id(key, time):
        candidates = [
            (n, t) for n, k, t, _ in right_rows if None not in (k, t, time) and k == key
        ]
        gaps = [(t - time if forward else time - t, n) for n, t in candidates]
        return min(((gap, n) for gap, n in gaps if gap > 0), default=(0, None))[1]

    joined_df = asof_join(
        create_df(session, left_rows, "id int, key string, t int"),
        create_df(session, right_rows, "offer int, key string, at int"),
        ["key"],
        "t",
        "at",
        forward,
        tie_break=["offer"],
    )
    assert_rows_equal(
        joined_df.select("id", "offer"),
        [(n, find_nearest_id(k, t)) for n, k, t, _ in left_rows],
    )


def test_version_joins_handle_long_overlapping_histories(session):
    rng = random.Random(4)

    def offset_to_date(offset):
        return None if offset is None else date(2025, 1, 1) + timedelta(offset)

    versions = []
    for sk in range(120):
        start = rng.randrange(400)
        length = rng.choice([-1, 0, 1, 8, 9, 20])
        end = None if sk % 59 == 58 else start + length
        versions.append(
            (
                sk,
                "hot" if sk % 10 else "cold",
                offset_to_date(start),
                offset_to_date(end),
            )
        )
    days = [None, *map(offset_to_date, range(-20, 450))]
    facts = [(key, day) for key in ("hot", "cold", "new", None) for day in days]

    def get_effective_sks(key, as_of):
        matches = [
            (s, n)
            for n, k, s, e in versions
            if as_of and k == key and s <= as_of < (e or date.max)
        ]
        return [sk for _, sk in sorted(matches)] or [None]

    date_schema = "effective_start_date date, effective_end_date date"
    history_df = create_df(session, versions, f"sk int, key string, {date_schema}")
    join_args = (
        create_df(session, facts, "key string, day date"),
        history_df,
        "key",
        "day",
    )
    expected_all = [(*fact, sk) for fact in facts for sk in get_effective_sks(*fact)]
    assert_rows_equal(join_all_versions(*join_args, ["sk"]), expected_all)
    assert_rows_equal(
        join_one_version(*join_args, "sk"),
        [(*f, get_effective_sks(*f)[-1]) for f in facts],
    )


def test_version_join_shuffles_facts_at_most_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    history_df = session.range(50_000).selectExpr(
        "id AS sk",
        "id AS key",
        "DATE '2025-01-01' AS effective_start_date",
        "date(NULL) AS effective_end_date",
    )
    facts_df = session.range(50_000).selectExpr(
        "id AS key", "date_from_unix_date(int(id)) AS day"
    )
    plan = get_physical_plan(join_one_version(facts_df, history_df, "key", "day", "sk"))
    assert plan.count("SortMergeJoin") == 1 and "NestedLoop" not in plan


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_per_key(df, ["key"], [desc("id")], 2, "place")
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_join_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_rules_keep_only_passing_rows_and_count_null_results(spark):
    df = create_df(spark, [(2,), (3,), (-1,), (None,)], "n int")
    expected_report = [
        ("things", "positive", "drop", 2, 1, 1),
        ("things", "small", "drop", 3, 0, 1),
        ("things", "even", "warn", 1, 2, 1),
    ]
    assert_rows_equal(rule_report(df, {RULES: lit(True)}), expected_report)
    validator = RuleValidator(df, RULES)
    assert_rows_equal(materialize(validator.accepted), [(2,), (3,)])
    assert_rows_equal(validator.report(), expected_report)
    expected_violations = [
        (2, []),
        (3, []),
        (-1, ["positive"]),
        (None, ["positive", "small"]),
    ]
    assert_rows_equal(df.select("n", RULES.broken_rules()), expected_violations)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
