"""Test physical plan properties that affect scalability, such as shuffles, pruning and skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paywarden import workspace
from paywarden.operators import cleaning, graphs, history, ordered, patterns, scoring
from paywarden.operators.frames import bloom_prefilter
from paywarden.operators.measures import SumMeasure
from paywarden.operators.ordered import SlicedWindow
from paywarden.plans.lake_jobs import read_within_retention
from paywarden.queries import all_queries, behaviour
from paywarden.session import overridden
from paywarden.sources import splits
from paywarden.sources.folders import Folder
from paywarden.sources.snapshot import read_table
from paywarden.streaming.ledger import select_new_versions
from paywarden.streaming.messages import decode_payments
from tests.builders import after_noon, write_raw_file, payment, make_payments_df, record
from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows

# Disable auto-broadcast and lower the skew thresholds so the sample's top customer is a hot key.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a multi-file copy of the sample with a third of the payments on one card, merchant and day."""
    output_dir = tmp_path_factory.mktemp("skewed")
    hot_keys = {
        "customer_id": "CUST-00007",
        "account_id": "ACC-00007",
        "merchant_id": "MERCH-0001",
    }
    hot_keys |= {"customer_number": 7, "month": "11", "day": "01"}
    for name in ("customers", "accounts", "merchants"):
        read_table(spark, sample_dir, name).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    for name in ("raw_transactions", "processed_history", "payment_facts"):
        df = read_table(spark, sample_dir, name)
        is_hot = F.hash("transaction_id") % 3 == 0
        skewed_cols = {
            c: F.when(is_hot, hot_keys[c]).otherwise(F.col(c))
            for c in df.columns
            if c in hot_keys
        }
        df.withColumns(skewed_cols).repartition(4).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_scoring_does_not_shuffle(spark, sample_dir):
    processed_df = read_table(spark, sample_dir, "processed_history")
    assert "Exchange" not in get_physical_plan(scoring.score(processed_df))


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    cleaned_df = cleaning.clean(read_table(spark, sample_dir, "raw_transactions"))
    _, pre_shuffle_plan = get_physical_plan(cleaned_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(amount\)",
        get_physical_plan(cleaned_df, "formatted"),
    )


def test_query_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        all_queries()["velocity_features"](spark, sample_dir), "formatted"
    )
    [read_schema] = re.findall(
        r"Location: .*processed_history.*\n.*\nReadSchema: (.*)", plan
    )
    scanned_columns = set(re.findall(r"(\w+):", read_schema))
    assert scanned_columns == {
        "transaction_id",
        "customer_id",
        "amount",
        "currency",
        "transaction_ts",
    }


def test_retention_prunes_expired_partitions(spark, tmp_path):
    for day in ("01", "20"):
        write_raw_file(tmp_path, day, "a", record(day))
    # Corrupt the expired file so that the test fails if it is read.
    (tmp_path / "year=2025/month=12/day=01/a.json.gz").write_text("not gzip")
    assert len(read_within_retention(spark, str(tmp_path), days=18).collect()) == 1


def test_payload_is_parsed_once(spark, sample_dir):
    scored_df = scoring.score(
        decode_payments(read_table(spark, sample_dir, "stream_records"))
    )
    assert get_physical_plan(scored_df, "formatted").count("from_json(") == 1


def test_decoding_codegen_stays_under_jit_method_size_limit(spark, sample_dir):
    scored_df = scoring.score(
        decode_payments(read_table(spark, sample_dir, "stream_records"))
    )
    new_versions_df = select_new_versions(
        scored_df.select("transaction_id", "sequence_number", "fraud_risk_band")
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(new_versions_df, "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < 8000


def shuffle_sizes(df) -> list[list[int]]:
    """Execute the query and return the partition sizes, in bytes, for each shuffle stage."""
    df.collect()
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return sizes


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("conform_transactions", 5),
        ("orphan_transactions", 6),
        ("copied_attribute_audit", 4),
        ("rescore_with_master_data", 2),
        ("first_seen_features", 3),
    ],
)
def test_shuffles_are_balanced_before_adaptive_execution(
    spark, skewed_dir, name, shuffles
):
    with overridden(spark, LARGE_DATA_CONF):
        sizes = shuffle_sizes(all_queries()[name](spark, skewed_dir))
        rows_without_broadcast = collect_rows(all_queries()[name](spark, skewed_dir))
    assert len(sizes) == shuffles
    assert (
        max(max(partition_sizes) / sum(partition_sizes) for partition_sizes in sizes)
        < 0.06
    )
    assert rows_without_broadcast == collect_rows(
        all_queries()[name](spark, skewed_dir)
    )


@pytest.mark.parametrize(
    ("features", "passes"),
    [
        (lambda payments_df, _: history.velocity(payments_df), 3),
        (lambda payments_df, _: history.with_rolling_distinct_counts(payments_df), 3),
        (history.first_seen, 3),
        (history.with_behaviour, 4),
    ],
)
def test_history_features_limit_number_of_input_scans(
    spark, skewed_dir, monkeypatch, features, passes
):
    # Stub out the oversized-amount scan: it skips files using statistics, which the counting UDF prevents.
    monkeypatch.setattr(history, "_oversized_units", lambda payments_df: [])
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    payments_df = read_table(spark, skewed_dir, "processed_history")
    features(
        payments_df.filter(counting_udf()), read_table(spark, skewed_dir, "customers")
    ).collect()
    assert rows_read.value <= passes * payments_df.count()


def test_burst_detection_does_not_shuffle_isolated_payments(spark):
    burst_rows = [payment("t", transaction_ts=after_noon(seconds=i)) for i in range(5)]
    isolated_rows = [
        payment("t", transaction_ts=after_noon(hours=i)) for i in range(1, 5000)
    ]
    with overridden(spark, LARGE_DATA_CONF):
        bursts_df = patterns.detect_velocity_bursts(
            make_payments_df(spark, *burst_rows, *isolated_rows)
        )
        assert sum(map(sum, shuffle_sizes(bursts_df))) < 5000
    assert collect_rows(bursts_df, "payment_count") == [(5,)]


def test_bloom_prefilter_does_not_shuffle_existing_rows(spark):
    existing_df = spark.range(200_000)
    changes_df = spark.range(0, 400_000, 2000)
    filtered_df = bloom_prefilter(existing_df, changes_df, "id")
    assert sum(map(sum, shuffle_sizes(filtered_df))) < 20_000
    assert collect_rows(filtered_df) == collect_rows(changes_df)[:100]


def test_frontier_expansion_shuffles_only_reached_rows(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id AS customer_id", "id div 2 AS device", "1 devices"
    )
    frontier_df = edges_df.filter("customer_id = 8").withColumn(
        "nearest_source", F.lit(0)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            sum(
                map(
                    sum,
                    shuffle_sizes(
                        graphs._expand_frontier(edges_df, frontier_df, reach=1)
                    ),
                )
            )
            < 1000
        )


@pytest.mark.parametrize(
    "name", ["merchant_history_features", "common_purchase_points"]
)
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, skewed_dir, name):
    with overridden(spark, LARGE_DATA_CONF):
        result_df = all_queries()[name](spark, skewed_dir)
        result_df.collect()
        plan = get_physical_plan(result_df)
    assert "skew=true" in plan
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("position", ["id", "id * 0"], ids=["distinct", "all tied"])
def test_sliced_window_distributes_single_group_across_partitions(spark, position):
    df = spark.range(40_000, numPartitions=32).selectExpr(
        "'hot' AS key", f"{position} AS at"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        window = SlicedWindow(["key"], ["at"], like=df)
        counts_df = window.apply(df, through={"n": SumMeasure(F.lit(1))})
        partitions = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("n").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partitions) < 0.4 * 40_000


@pytest.mark.parametrize(
    "name", ["scan_json_array", "master_data_load", "stream_land_raw", "stream_scoring"]
)
def test_repartitioning_single_row_group_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    single_task_rows = collect_rows(all_queries()[name](spark, awkward_dir))
    monkeypatch.setattr(splits, "SMALL_BYTES", 0)
    assert collect_rows(all_queries()[name](spark, awkward_dir)) == single_task_rows


def test_archive_is_repartitioned_only_when_task_slots_would_be_idle(
    spark, sample_dir, tmp_path, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    files_df = read_table(spark, sample_dir, "batch_files")
    assert "Exchange" not in get_physical_plan(files_df)
    files_df.repartition(4 * parallelism).write.parquet(
        f"{tmp_path}/batch_files.parquet"
    )
    monkeypatch.setattr(splits, "SMALL_BYTES", 0)
    assert (
        "Exchange" in get_physical_plan(read_table(spark, sample_dir, "batch_files"))
    ) == (parallelism > 1)
    assert "Exchange" not in get_physical_plan(
        read_table(spark, str(tmp_path), "batch_files")
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    [path] = workspace.saved(spark.range(1, numPartitions=1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_preserves_sibling_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_marker("kept")
    with folder.scratch("work") as scratch:
        scratch.write_marker("temporary")
    assert folder.names() == ["kept"]


@pytest.mark.parametrize(
    "key", ["id div 10", "'all'"], ids=["small groups", "one group"]
)
def test_sliced_window_partition_size_is_bounded(spark, key):
    df = spark.range(1_500_000).selectExpr(f"{key} AS key", "id AS at")
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        window = SlicedWindow(["key"], ["at"], like=df)
        counts_df = window.apply(df, through={"n": SumMeasure(F.lit(1))})
        partitions = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("n").alias("rows"))
            .collect()
        )
    assert sum(partition.rows for partition in partitions) == 1_500_000
    assert max(partition.rows for partition in partitions) < 300_000


def test_rolling_distinct_counts_are_exact_with_more_tasks_than_shuffle_partitions(
    spark, skewed_dir, monkeypatch
):
    monkeypatch.setattr(ordered, "_ROWS_PER_TASK", 200)
    counts_df = behaviour.rolling_distinct_features(spark, skewed_dir)
    assert counts_df.rdd.getNumPartitions() > 24
    assert_matches_sql(counts_df, skewed_dir, behaviour.ROLLING_DISTINCT_FEATURES_SQL)
