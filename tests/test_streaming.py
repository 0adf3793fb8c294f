import os
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from telemark.functions.dates import utc_date
from telemark.plans import evaluation, given, ingest
from telemark.plans.features import DICTIONARY_COLUMNS
from telemark.operators.dictionary import fit_dictionary
from telemark.operators.scoring import linear_terms_of
from telemark.sources import tables
from telemark.streaming import jobs
from telemark.streaming.runner import landing_stream, run_available

from oracle import normalise, spark_rows


def _stage(spark, calls, land, parts=4):
    """Write the calls as several landing files in loaded_ts order."""
    ordered = calls.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_ts", "record_id")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").write.parquet(os.path.join(land, f"bank_contacts-{p}.parquet"))


def _same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))


def test_streaming_scoring_once_per_record_across_restarts(spark, small_tables_dir):
    calls = tables.calls(spark, small_tables_dir)
    land, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(spark, calls, land)
    terms = linear_terms_of(tables.model_coefficients(spark, small_tables_dir), given.LOGISTIC_MODEL)
    pattern = os.path.join(land, "bank_contacts*.parquet")
    for _ in range(3):  # each run stops after one file; later runs resume
        stream = landing_stream(spark, pattern, calls.schema, max_files_per_trigger=1)
        q = jobs.logistic_scoring_stream(stream, terms, out, available_now=False)
        q.processAllAvailable()
        q.stop()
    run_available(jobs.logistic_scoring_stream(landing_stream(spark, pattern, calls.schema), terms, out))
    got = spark.read.parquet(os.path.join(out, "scores"))
    assert got.count() == got.select("record_id").distinct().count()
    _same(got, given.logistic_score_given(spark, small_tables_dir).distinct())


def test_streaming_counts_accuracy_and_daily(spark, tables_dir):
    calls = tables.calls(spark, tables_dir)
    once = calls.dropDuplicates(["record_id"])
    counts = jobs.streaming_category_counts(spark, tables_dir)
    _same(counts, fit_dictionary(once, DICTIONARY_COLUMNS).table)

    acc = jobs.streaming_model_accuracy(spark, tables_dir)
    _same(acc, evaluation.logged_accuracy_by_model(spark, tables_dir).drop("majority_share"))

    daily = jobs.streaming_daily_outcomes(spark, tables_dir)
    want = once.groupBy(utc_date(F.col("call_ts")).alias("call_date")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count("y").alias("n_known"),
        F.sum(F.when(F.col("y").contains("yes"), 1).otherwise(0)).alias("n_yes"),
    )
    _same(daily, want.select("call_date", *[F.col(c).cast("bigint") for c in ["n_calls", "n_known", "n_yes"]]))


def test_daily_outcomes_accept_late_rows_in_landing_order(spark, tables_dir):
    calls = tables.calls(spark, tables_dir)
    land, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(spark, calls, land, parts=6)
    pattern = os.path.join(land, "bank_contacts*.parquet")
    stream = landing_stream(spark, pattern, calls.schema, max_files_per_trigger=1)
    run_available(jobs.daily_outcomes_stream(stream, out))
    got = jobs.daily_outcomes_result(spark, out)
    once = calls.dropDuplicates(["record_id"])
    want = once.groupBy(utc_date(F.col("call_ts")).alias("call_date")).agg(F.count(F.lit(1)).cast("bigint").alias("n_calls"))
    _same(got.select("call_date", "n_calls"), want)


def test_upsert_one_row_per_record_and_rerun(spark, small_tables_dir):
    calls = tables.calls(spark, small_tables_dir)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = ingest.merge_batches(spark, calls, target)
    merged = ingest.read_merged(spark, target)
    _same(merged, calls.distinct())
    # Merging everything again (a rerun after a stop) finds nothing to do.
    assert ingest.merge_batches(spark, calls, target) == []
    _same(ingest.read_merged(spark, target), calls.distinct())
    # Up to the middle of a month, then everything, then in another order.
    middle = calls.selectExpr("percentile_approx(loaded_ts, 0.5) AS t").head()["t"]
    early, late = calls.where(F.col("loaded_ts") < middle), calls.where(F.col("loaded_ts") >= middle)
    for parts in ([early, calls], [late, early]):
        split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for part in parts:
            ingest.merge_batches(spark, part, split)
        _same(ingest.read_merged(spark, split), calls.distinct())
    # A run that stopped between batches goes on.
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.merge_batches(spark, calls.where(ingest.load_batch_key(F.col("loaded_ts")) <= batches[len(batches) // 2]), other)
    assert ingest.merge_batches(spark, calls, other, batches_per_job=3) == batches[len(batches) // 2 + 1 :]
    _same(ingest.read_merged(spark, other), calls.distinct())


def test_running_counts_resume_after_stops(spark, small_tables_dir):
    calls = tables.calls(spark, small_tables_dir)
    land, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(spark, calls, land)
    pattern = os.path.join(land, "bank_contacts*.parquet")
    for _ in range(2):  # stop after one landed file, twice
        q = jobs.category_counts_stream(landing_stream(spark, pattern, calls.schema, 1), out, available_now=False)
        q.processAllAvailable()
        q.stop()
    run_available(jobs.category_counts_stream(landing_stream(spark, pattern, calls.schema), out))
    run_available(jobs.category_counts_stream(landing_stream(spark, pattern, calls.schema), out))
    once = calls.dropDuplicates(["record_id"])
    _same(jobs.category_counts_result(spark, out), fit_dictionary(once, DICTIONARY_COLUMNS).table)


def test_running_counts_of_odd_rows_and_order_of_shuffled_texts(spark):
    # Made-up calls: one delivered twice, one with missing texts, one with blank texts and one without any.
    columns = ["record_id", *DICTIONARY_COLUMNS]
    full = [1, "admin", "married", "primary", "no", "yes", "no", "cellular", "may", "unknown", "yes"]
    rows = [full, full, [2, "admin", None, "primary", *[None] * 6, "no"], [3, "", " admin", *["no"] * 8], [4, *[None] * 10]]
    land, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} {'long' if c == 'record_id' else 'string'}" for c in columns))
    calls.write.parquet(os.path.join(land, "bank_contacts.parquet"))
    query = jobs.category_counts_stream(landing_stream(spark, os.path.join(land, "bank_contacts*.parquet"), calls.schema), out)
    run_available(query)
    _same(jobs.category_counts_result(spark, out), fit_dictionary(calls.distinct(), DICTIONARY_COLUMNS).table)
    jobs_found = {r.value: (r.n, r.idx) for r in jobs.category_counts_result(spark, out).where("col_name = 'job'").collect()}
    assert jobs_found == {"admin": (2, 0), "": (1, 1)}
    # Texts of up to 8 bytes travel before longer ones.
    shuffled = re.search(r"Exchange hashpartitioning\(record_id.*?\[(record_id#[^]]*)", query._jsq.explainInternal(False), re.DOTALL)[1]
    assert re.findall(r"(\w+)#", shuffled) == ["record_id", "in_default", "housing", "loan", "y", "month", "marital", "poutcome", "contact", "education", "job"]
