"""Test the query plan and partitioning properties that let jobs scale to large, skewed data."""

import threading
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from rampwise.features.loads import DATED_FLIGHT_KEY
from rampwise.features.table import ExtractSettings, build_feature_table
from rampwise.operators.graph import solve_fixed_point
from rampwise.operators.keyed import MAX_BROADCAST_BYTES, DailyLookup, attach
from rampwise.operators.ordering import top_n_per_group, with_row_number
from rampwise.plans import insights
from rampwise.plans.scoring import publish_risk_scores
from rampwise.queries.features import rolling_route_rates
from rampwise.queries.operations import missed_connections
from rampwise.queries.scores import publish_daily_rankings
from rampwise.session import changed_settings
from rampwise.sources.csv_reports import read_report, report_path
from rampwise.sources.score_file import read_score_file, write_score_file
from rampwise.sources.tables import RawTables, read_raw_tables, write_table
from tests.support import assert_same_rows, make_raw_table, table

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def capture_query_plans(spark, job) -> list[str]:
    """Run the job and return the final physical plan of each query it executes."""

    def list_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(index)
            for index in range(max(0, executions.size() - 50), executions.size())
        ]

    last_id = max(
        (query.executionId() for query in list_recent_executions()), default=-1
    )
    job()
    plans = [
        query.physicalPlanDescription()
        for query in list_recent_executions()
        if query.executionId() > last_id
    ]
    return [
        plan.partition("== Initial Plan ==")[0].partition("\n\n")[0] for plan in plans
    ]


def capture_stage_metrics(spark, job) -> list:
    """Run the job and return the metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def test_non_connecting_bookings_and_bags_are_filtered_early_to_limit_shuffles(
    spark, output
):
    flight = {
        "dep": "2024-03-01 10:00",
        "arr": "2024-03-01 12:00",
        "transfer_bag_count": "0",
    }
    trips = [
        flight | {"record_locator": f"R{i}", "bag_tag_number": f"T{i}"}
        for i in range(1000)
    ]
    for name, rows in (("flights", [flight]), ("bookings", trips), ("bags", trips)):
        write_table(make_raw_table(spark, name, rows), output, name)
    write_table(
        table(spark, "bag_tag_number string, record_locator string", trips),
        output,
        "bag_owners",
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = capture_stage_metrics(
            spark, lambda: missed_connections(spark, output).collect()
        )
    shuffles_per_trip = sum(stage.shuffleWriteRecords() for stage in stages) // len(
        trips
    )
    assert 0 < shuffles_per_trip <= len(["locator", "booking", "bag owner"])


def test_rankings_scan_score_file_once_and_sort_flights_once(spark, small_extract):
    plans = capture_query_plans(
        spark, lambda: publish_daily_rankings(spark, small_extract)
    )
    (scan_plan,) = (plan for plan in plans if "Scan csv" in plan)
    assert "Exchange" not in scan_plan
    assert sum(" Sort " in plan and "Aggregate" not in plan for plan in plans) == 1


# Synthetic values that exercise CSV parsing edge cases.
@pytest.mark.parametrize(
    "carriers",
    [[], [None, "#z", "#z", 'a"b,', " é ", "back\\"], ["a\nb", "a\r\nb", "a\rb"]],
)
def test_compressed_score_file_is_written_without_rescanning_output(
    spark, output, carriers
):
    scored = table(
        spark, "company_id string, fds double", [(carrier, 1.5) for carrier in carriers]
    )
    plans = capture_query_plans(
        spark, lambda: write_score_file(scored, output, compressed=True)
    )
    assert not any("Scan text" in plan or "Scan csv" in plan for plan in plans)
    assert_same_rows(
        read_score_file(spark, f"{output}/flight_scores.csv").select(*scored.columns),
        scored,
    )


def test_fixed_point_solver_uses_joins_without_python_udfs(spark):
    terms = spark.sql(
        "FROM VALUES (0, 1, NULL, 1D), (0, 1, 1, 0.01D) AS terms(system, node, source, factor)"
    )
    plans = "".join(
        capture_query_plans(spark, lambda: solve_fixed_point(terms, "system", 0.01))
    )
    assert "Join" in plans and not any(
        operator in plans for operator in ("Python", "Pandas", "Arrow")
    )


def test_attach_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, skewed):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with changed_settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            attach(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_row_numbering_splits_hot_key_across_partitions(skewed, many_slices):
    hot_key_rows = with_row_number(skewed, ["key"], ["id"]).where("key = 0")
    (max_partition_rows,) = (
        hot_key_rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < ROW_COUNT / 3
    assert hot_key_rows.where("position <> id / 3 + 1").isEmpty()


def test_row_numbers_are_correct_after_shuffle_output_loss(spark, skewed, many_slices):
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = threading.Event()

    def simulate_repeated_executor_loss():
        for _ in range(30):
            if not finished.wait(0.05):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=simulate_repeated_executor_loss)
    fault_injector.start()
    try:
        numbered = with_row_number(skewed.repartition(5), [], ["id"])
    finally:
        finished.set()
        fault_injector.join()
    assert numbered.where("position = id + 1").count() == numbered.count() == ROW_COUNT


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


def test_unused_columns_are_pruned_and_timestamps_are_parsed_once(spark, small_extract):
    plan = get_final_plan(rolling_route_rates(spark, small_extract))
    assert "total_seats" not in plan
    assert plan.count("as timestamp_ntz") == len(
        ["scheduled departure", "actual departure"]
    )


def test_small_lookups_are_broadcast_without_shuffling_flights(spark, small_extract):
    plan = get_final_plan(build_feature_table(read_raw_tables(spark, small_extract)))
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan
        for operator in ("ShuffleQueryStage", "NestedLoop", "Cartesian", "Python")
    )


def test_routes_hubs_type_rates_and_peak_months_share_one_flights_scan(spark):
    flights = [
        {"dep": "2024-03-01 10:00", "arr": "2024-03-01 12:00", "fleet_type": "T"}
    ] * 1000
    raw = RawTables(
        make_raw_table(spark, "flights", flights),
        *(make_raw_table(spark, name, [{}]) for name in ("bookings", "bags")),
        table(spark, "airport_row long, airport_iata_code string", [(1, "AAA")]),
    )
    scan_count = sum(
        stage.inputRecords()
        for stage in capture_stage_metrics(spark, lambda: build_feature_table(raw))
    ) // len(flights)
    assert scan_count == len(
        [
            "traffic",
            "turns",
            "departure slots",
            "hourly arrivals",
            "arrival slots",
            "route days",
        ]
    )


def test_flights_are_shuffled_only_for_score_and_load_joins(spark, output):
    raw = RawTables(
        make_raw_table(
            spark,
            "flights",
            [{"dep": "2024-03-01 10:00", "arr": "2024-03-01 12:00", "fleet_type": "T"}],
        ),
        *(make_raw_table(spark, name, [{}]) for name in ("bookings", "bags")),
        table(spark, "airport_row long, airport_iata_code string", [(1, "AAA")]),
    )
    risks = table(spark, "flight_id long, probability double", [(1, 0.5)])
    settings = ExtractSettings(load_keys=DATED_FLIGHT_KEY)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        *_, write_plan, _ = capture_query_plans(
            spark, lambda: publish_risk_scores(raw, risks, output, settings)
        )
    assert write_plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize("bound", [MAX_BROADCAST_BYTES, 1000])
def test_daily_lookup_matches_regular_join_and_is_broadcast_only_within_size_limit(
    spark, bound
):
    day_expr = "date_from_unix_date(int(nullif(id div 3, 7)) - 100) AS day"
    df = spark.range(900).selectExpr("id", "nullif(id % 3, 2) AS key", day_expr)
    lookup = df.where("id % 5 > 0 AND id < 600").selectExpr(
        "key", "day", "id AS total", "nullif(id % 7, 0) / 7 rate"
    )
    joined = DailyLookup.store(lookup, ["key"], "day", bound).add_to(df)
    assert_same_rows(joined, attach(df, lookup, ["key", "day"]))
    assert ("BroadcastHashJoin" in get_final_plan(joined)) == (
        bound == MAX_BROADCAST_BYTES
    )


def test_insights_temporarily_cap_codegen_method_size_at_jit_limit(spark, monkeypatch):
    def capture_method_limit(*_):
        return table(spark, "bytes string", [(spark.conf.get(conf_key),)])

    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_limit = spark.conf.get(conf_key)
    monkeypatch.setattr(insights, "_write_insights", capture_method_limit)
    assert insights.publish_insights(spark, "scores", "output").first().bytes == "8000"
    assert spark.conf.get(conf_key) == original_limit


@pytest.mark.parametrize("copies", [0, 2])
def test_insights_compute_priorities_once_and_write_them_in_order(
    spark, output, copies
):
    flights = [
        (dest, "2024-03-01 10:00", 5.0, label, 90.0 * label, -label)
        for dest in ("BBB", None)
        for label in (0, 1)
    ]
    schema = "dest string, dep_ts string, fds double, difficult int, total_seats double, red_eye int"
    score_file = write_score_file(table(spark, schema, flights * copies), output)
    plans = capture_query_plans(
        spark, lambda: insights.publish_insights(spark, score_file, output)
    )
    assert sum("WindowGroupLimit" in plan for plan in plans) <= 1

    def read_report_rows(name, *columns):
        return [
            tuple(row)
            for row in read_report(spark, report_path(output, name))
            .select(*columns)
            .collect()
        ]

    driver_rows, null_dest_rows = (
        ([("BBB", "total_seats"), ("BBB", "red_eye")], [(None, None)])
        if copies
        else ([], [])
    )
    assert read_report_rows("destination_drivers", "arr_ap", "feature") == driver_rows
    assert (
        read_report_rows("recommended_priorities", "arr_ap", "feature")
        == driver_rows + null_dest_rows
    )
