"""Physical plan properties: row-by-row jobs never shuffle, and no job runs Python UDFs."""

import os

import pytest
from pyspark.sql import functions as F

from tasador.operators import cleaning as C
from tasador.operators import features as FE
from tasador.plans import analysis_jobs, cleaning_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_by_row_cleaning_has_no_exchange(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "rentals_dev.parquet"))
    assert "Exchange" not in plan_text(C.clean(raw))
    model = FE.PreprocessModel(capping={"Banos": {"lower": 1.0, "upper": 4.0}},
                               scaling={"id_grid": {"mean": 1.0, "std": 2.0}})
    assert "Exchange" not in plan_text(FE.transform(C.clean(raw), model))


def test_scan_reads_only_needed_columns(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "rentals_dev.parquet"))
    plan = plan_text(raw.select("STotalM2").where("STotalM2 > 0"))
    assert "ReadSchema: struct<STotalM2:double>" in plan and "PushedFilters" in plan


@pytest.mark.parametrize("job", [cleaning_jobs.clean_rows, analysis_jobs.value_frequencies,
                                 analysis_jobs.top_categories, analysis_jobs.geo_cell_summary])
def test_no_python_udfs(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cleaned_columns_shuffle_only_what_they_depend_on(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "rentals_dev.parquet"))
    plan = C.clean_distinct(raw, columns=["precio_pesos_constantes", "SUM"])._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    kept = dealt[:dealt.index("_row2") + 200].split(" AS _row2")[1]
    assert "SalonFiestas" in kept and "precio_pesos_constantes" in kept and "LONGITUDE" not in kept


def test_distinct_rows_may_look_equal_in_the_cleaned_columns(spark):
    rows = [(1.0, "a", None), (1.0, None, "a"), (1.0, "a", None), (-0.0, "b", "b"), (0.0, "b", "b"), (float("nan"), None, None), (float("nan"), None, None)]
    df = spark.createDataFrame(rows, "x double, s string, t string")
    assert C.clean_distinct(df, C.CleaningConfig(), ["x"]).groupBy("x").count().orderBy("x").collect() == [(None, 1), (0.0, 1), (1.0, 2)]
    assert C.drop_duplicates(df).count() == 4 and tuple(C.duplicate_count(df).first()) == (7, 4, 3)


def test_no_task_compares_more_rows_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_TASK", 100)
    df = spark.range(2000).selectExpr("id % 1500 AS x")
    for found in (C.drop_duplicates(df), C.clean_distinct(df, C.CleaningConfig(), ["x"]), C.copies(df)):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 1500 and max(sizes) <= 200
