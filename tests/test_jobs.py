"""Jobs without reference SQL, checked against the one-shot results they must equal."""

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from subscope.jobs import tables as table_jobs
from subscope.plans import merging, renewals
from subscope.plans.inputs import CustomerData
from subscope.schemas import RAW_SCHEMAS
from subscope.sources.tables import SchemaMismatch, check_schema, latest_version, publish_set, read_published, scratch_root, table_path
from subscope.streaming import renewals as streams

from .compare import normalised


def same_rows(a, b):
    assert a.columns == b.columns
    assert normalised(a.collect()) == normalised(b.collect())


def scratch(spark, what):
    return f"{scratch_root(spark)}/tests-{what}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def data(spark, sf001):
    return CustomerData(spark, sf001)


def test_merge_is_split_and_order_independent(spark, data):
    want = data.renewals
    for n, reverse in [(3, False), (5, True)]:
        parts = merging.split_batches(data.raw_renewals, n)
        if reverse:
            parts = parts[::-1]
        kept = merging.merge_exports(spark, parts, data.prices, scratch(spark, "merge"), fold_every=2)
        same_rows(merging.read_merged(kept, data.raw_supplemental), want)


def test_merge_replay_changes_nothing(spark, data):
    parts = merging.split_batches(data.raw_renewals, 2)
    table = scratch(spark, "merge")
    first = merging.merge_exports(spark, parts[:1], data.prices, table)
    once = spark.createDataFrame(first.collect(), first.schema)
    twice = merging.merge_exports(spark, parts[:1], data.prices, table)
    same_rows(twice, once)
    dup = once.where(F.col("prospectstatus_raw") == "Duplicate Entry").count()
    assert dup == 0


def test_merge_job_equals_cleaning(spark, sf001, data):
    same_rows(table_jobs.merge_renewal_export(spark, sf001), data.renewals)


def _split_export(spark, data, folder, parts):
    for i, part in enumerate(merging.split_batches(data.raw_renewals, parts)):
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")


def test_stream_restart_gives_clean_table(spark, data):
    base = scratch(spark, "stream")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/checkpoint"
    parts = merging.split_batches(data.raw_renewals, 4)
    # First run sees two export files, the second run (same checkpoint) the rest.
    for i in (2, 0):
        parts[i].coalesce(1).write.parquet(f"{landing}/export-{i}")
    prices = data.prices
    def run():
        stream = (spark.readStream.schema(RAW_SCHEMAS["renewing_customers"])
                  .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                  .parquet(landing))
        streams.keep_renewals_current(stream, prices, state, ckpt)
    run()
    first = merging.read_batches(spark, state, streams.KEPT_RENEWALS).count()
    for i in (3, 1):
        parts[i].coalesce(1).write.parquet(f"{landing}/export-{i}")
    run()
    run()  # nothing new: a restart with no input changes nothing
    assert 0 < first <= data.renewals.count()
    same_rows(streams.current_renewals(spark, state, data.raw_supplemental), data.renewals)
    want = renewals.outcomes_by_band(data.renewals)
    same_rows(streams.current_band_outcomes(spark, state).select(*want.columns), want)


def test_stream_jobs_equal_batch(spark, sf001, data):
    same_rows(table_jobs.stream_renewal_latest(spark, sf001), data.renewals)
    same_rows(table_jobs.stream_outcomes_by_band(spark, sf001), renewals.outcomes_by_band(data.renewals))
    # One export file is one micro-batch, so the stream sees the whole table at once.
    same_rows(table_jobs.stream_live_survivorship(spark, sf001), data.live)


def test_stream_and_merge_jobs_continue_from_saved_progress(spark, sf0001):
    folder = scratch(spark, "exports")
    for name in RAW_SCHEMAS:
        spark.read.parquet(table_path(sf0001, name)).coalesce(1).write.parquet(table_path(folder, name))
    spark.conf.set("subscope.warehouse.dir", scratch(spark, "warehouse"))
    try:
        warehouse = spark.conf.get("subscope.warehouse.dir")
        want = normalised(CustomerData(spark, folder).renewals.collect())
        for job, where in [(table_jobs.stream_renewal_latest, "stream-renewals/runs/*/tables"), (table_jobs.merge_renewal_export, "merge/runs/*")]:
            rows = []
            for _ in range(2):
                assert normalised(job(spark, folder).collect()) == want
                assert normalised(read_published(spark, f"{warehouse}/clean", "renewing_customers").collect()) == want
                rows.append(spark.read.parquet(f"{warehouse}/{where}/renewals_kept/data/*").count())
            if job is table_jobs.stream_renewal_latest:
                assert rows[0] == rows[1]  # the second run had nothing left to read
        # An export replaced under its old name is read again.
        half = CustomerData(spark, folder).raw_renewals.where(F.pmod(F.xxhash64("coref"), F.lit(2)) == 0)
        spark.createDataFrame(half.collect(), half.schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, "renewing_customers"))
        got = table_jobs.stream_renewal_latest(spark, folder)
        same_rows(got, CustomerData(spark, folder).renewals)
        assert 0 < got.count() < len(want)
    finally:
        spark.conf.unset("subscope.warehouse.dir")


def test_live_stream_remembers_the_stage_date_of_a_discarded_row(spark):
    base = scratch(spark, "live-date")
    schema = RAW_SCHEMAS["current_live_customers"]
    prices = spark.createDataFrame([("Band A", Decimal("100.00"))], "band string, price decimal(10,2)")

    def row(**cols):
        return tuple({"registrationdate": "1/15/2010", **cols}.get(f.name) for f in schema.fields)
    batches = [
        # The newest stage date stands on the worse row of its customer.
        [row(coref="C1", accountstage="Active", accountstagedate="1/20/2018", tenure=3),
         row(coref="C1", accountstage="Suspended", accountstagedate="1/20/2020", tenure=3)],
        [row(coref="C2", accountstage="Active", accountstagedate="1/20/2018")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/export-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{base}/landing")
        streams.keep_live_current(stream, prices, f"{base}/state", f"{base}/checkpoint", fold_every=1)
    got = {r.coref: r.tenure for r in streams.current_live(spark, f"{base}/state").collect()}
    assert got == {"C1": 3, "C2": 11}


def test_churn_model_held_out_quality(spark, sf001):
    scored = table_jobs.churn_propensity_model(spark, sf001).cache()
    data = CustomerData(spark, sf001)
    assert scored.count() == data.renewals.count()
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    labels = data.renewals.select(
        "coref", F.when(F.col("prospectoutcome") == "Lost", 1.0)
        .when(F.col("prospectoutcome") == "Won", 0.0).alias("label"))
    held = scored.join(labels, "coref").where(F.col("held_out"))
    labelled = scored.join(labels, "coref").where(F.col("label").isNotNull()).count()
    assert abs(held.count() / labelled - 0.2) < 0.05
    assert held.where(F.col("label").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.60, auc


def test_build_clean_tables_rerun_identical(spark, sf001, data):
    spark.conf.set("subscope.warehouse.dir", scratch(spark, "warehouse"))
    try:
        first = {r.table_name: r.rows_written for r in table_jobs.build_clean_tables(spark, sf001).collect()}
        second = {r.table_name: r.rows_written for r in table_jobs.build_clean_tables(spark, sf001).collect()}
    finally:
        spark.conf.unset("subscope.warehouse.dir")
    assert first == second == {
        "price_list": data.prices.count(), "supplemental_data": data.supplemental.count(),
        "current_live_customers": data.live.count(), "renewing_customers": data.renewals.count()}


def test_ingest_counts_and_schema_check(spark, sf001):
    got = {r.table_name: r.rows_written for r in table_jobs.ingest_raw_exports(spark, sf001).collect()}
    for name, n in got.items():
        assert n == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
    wrong = spark.read.parquet(os.path.join(sf001, "price_list.parquet")).withColumnRenamed("band", "tier")
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, RAW_SCHEMAS["price_list"], "price_list")


def test_csv_export_round_trip(spark, sf0001):
    from subscope.sources.tables import load_staging_csv, read_raw, write_csv_export
    base = scratch(spark, "csv")
    for name in RAW_SCHEMAS:
        df = read_raw(spark, sf0001, name)
        write_csv_export(df, f"{base}/{name}")
        back = load_staging_csv(spark, f"{base}/{name}", name, multi_line=True)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        empties = [c for c, t in df.dtypes if t == "string"]
        for c in empties:
            assert back.where(F.col(c) == "").count() == df.where(F.col(c) == "").count()
            assert back.where(F.col(c).isNull()).count() == df.where(F.col(c).isNull()).count()


@pytest.mark.parametrize("price, split", [("£1,0", True), ("£1\n0", False)])
def test_csv_file_is_split_where_no_field_holds_a_line_break(spark, price, split):
    from subscope.sources.tables import load_staging_csv, write_csv_export
    path = f"{scratch(spark, 'csv-split')}/price_list"
    df = spark.range(3000).selectExpr("cast(null as string) as dummy", "concat('Band \"', id, '\" ') as band", "'' as price").withColumn("price", F.lit(price))
    write_csv_export(df.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = load_staging_csv(spark, path, "price_list", multi_line=True)
        assert (back.select(F.spark_partition_id()).distinct().count() > 1) == split
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stored_table_reads_only_the_columns_used(spark):
    from subscope.sources.tables import stored
    table = stored(spark.range(5).selectExpr("id", "id + 1 as next"))
    plan = table.select("next")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<next:bigint>" in plan and table.count() == 5


def test_live_stream_over_two_files_equals_cleaning(spark, data):
    from subscope.functions.columns import mdy_date
    base = scratch(spark, "live-stream")
    landing, state, ckpt = f"{base}/landing", f"{base}/state", f"{base}/checkpoint"
    raw = data.raw_live
    latest = raw.agg(F.max(mdy_date("accountstagedate"))).first()[0]
    # The second file holds the row with the latest stage date, so tenures
    # missing in the first can't be estimated before it arrives.
    first = (F.pmod(F.xxhash64("dummy_split"), F.lit(2)) == 0) & ~(F.coalesce(mdy_date("accountstagedate") == F.lit(latest), F.lit(False)))
    raw = raw.withColumn("dummy_split", F.concat_ws("|", *raw.columns))
    raw.where(first).drop("dummy_split").coalesce(1).write.parquet(f"{landing}/export-0")
    prices = data.prices

    def run():
        stream = (spark.readStream.schema(RAW_SCHEMAS["current_live_customers"])
                  .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing))
        streams.keep_live_current(stream, prices, state, ckpt)
    run()
    raw.where(~first).drop("dummy_split").coalesce(1).write.parquet(f"{landing}/export-1")
    run()
    same_rows(streams.current_live(spark, state), data.live)


def test_csv_load_sets_unreadable_records_aside(spark, sf0001):
    from subscope.plans.publishing import load_csv_exports
    from subscope.sources.tables import write_csv_export
    folder, out = scratch(spark, "csv-exports"), scratch(spark, "csv-staging")
    rows = {"renewing_customers": [(" x,", "C1", "", 3, 'say "hi"\nthere', None, "Won", 1, "5"),
                                   (None, "C1", "1/2/2020", None, "", None, "Won", 1, "5")]}
    for name, schema in RAW_SCHEMAS.items():
        write_csv_export(spark.createDataFrame(rows.get(name, []), schema).coalesce(1), f"{folder}/{name}.csv")
    # Made-up records that can't be read: text for a number, and a field too few.
    bad = ["x,C2,1/2/2020,many,p,s,Won,1,5", "x,C3,1/2/2020,4,p,s,Won,1"]
    header = ",".join(RAW_SCHEMAS["renewing_customers"].names)
    spark.createDataFrame([(line,) for line in [header, *bad]], "value string").coalesce(1).write.mode("append").text(
        f"{folder}/renewing_customers.csv")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv_exports(spark, folder, out).collect()}
    assert len(got) == sum(len(s) for s in RAW_SCHEMAS.values())
    assert got["price_list", "band"] == (0, 0, 0, 0)
    assert got["renewing_customers", "coref"] == (2, 0, 0, 1)
    assert got["renewing_customers", "renewaldate"] == (2, 0, 1, 2)
    assert got["renewing_customers", "employees"] == (2, 1, 0, 1)
    assert got["renewing_customers", "prospectstatus"] == (2, 2, 0, 0)
    assert sorted(tuple(r) for r in read_published(spark, out, "staging_renewing_customers").na.fill("-").na.fill(-1).collect()) == sorted(
        tuple({int: -1, str: "-"}[int if i in (3, 7) else str] if v is None else v for i, v in enumerate(r)) for r in rows["renewing_customers"])
    assert sorted(r.record.strip() for r in read_published(spark, out, "unreadable_renewing_customers").collect()) == sorted(bad)


def test_reports_are_published_together(spark, sf0001):
    from subscope.plans import analysis
    root = scratch(spark, "reports")
    written = {r.report_name: r.rows_written for r in analysis.publish_reports(spark, sf0001, root).collect()}
    folder = latest_version(spark, root, "analysis")
    data = CustomerData(spark, sf0001)
    for name, want in [("outcomes_by_band", renewals.outcomes_by_band(data.renewals)),
                       ("competitor_by_sector", renewals.competitor_by_sector(data.enriched))]:
        same_rows(spark.read.parquet(f"{folder}/{name}"), want)
        assert written[name] == want.count()
    assert len(written) == 46
    with pytest.raises(Exception, match="no price"):
        broken = spark.range(1).select(F.raise_error(F.lit("no price")).alias("x"))
        publish_set({"outcomes_by_band": spark.range(1), "revenue_at_risk": broken}, root, "analysis")
    assert latest_version(spark, root, "analysis") == folder
