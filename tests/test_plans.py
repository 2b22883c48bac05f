"""Plan shape: work stays in the JVM, scans are pruned, top-k avoids a global sort."""

from viatico import jobs
from viatico.plans import costs, extract, integrate as integ, reports
from viatico.sources import landing


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cost_extract_has_no_python_and_parses_once(spark, small_dir):
    plan = physical(extract.extract_costs(landing.cost_lines(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_cost_lines_are_classified_without_describing_them(spark, small_dir):
    plan = physical(costs.classify_lines(landing.cost_lines(spark, small_dir), keep=["doc_line_id"]))
    assert "variant_get(doc#" in plan.lower() and "schemaofvariant(doc#" not in plan.lower()


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.late_arrivals(spark, small_dir)
    plan = physical(df)
    assert "ReadSchema: struct<doc_line_id:bigint,collection:string,file_name:string,arrived_at:timestamp>" in plan


def test_reports_use_top_k(spark, small_dir):
    costs, prices, aging = jobs._extracts(spark, small_dir)
    wh = integ.integrate(costs, prices, aging)
    plan = physical(reports.price_vs_lodging(wh))
    assert "TakeOrderedAndProject" in plan


def test_key_checks_do_not_build_the_join(spark, small_dir):
    plan = physical(jobs.key_violations(spark, small_dir))
    assert "SortMergeJoin" not in plan or "Inner" not in plan.split("SortMergeJoin")[1][:200]


def test_landing_filter_pushdown(spark, small_dir):
    df = landing.cost_lines(spark, small_dir).where("collection = 'asia'").select("doc_line_id")
    assert "PushedFilters: [IsNotNull(collection), EqualTo(collection,asia)]" in physical(df)
