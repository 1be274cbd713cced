"""Properties every job should have: partition-free results, grouped runs equal
separate runs, no per-row Python in the plans."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkinfer import __main__ as cli
from sparkinfer.operators import distribution, estimate
from sparkinfer.plans import elections, feeds
from sparkinfer.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_job_evaluates_python_per_row(spark, small_dir):
    jobs = cli.jobs()
    assert len(jobs) > 50
    for name, job in jobs.items():
        plan = _plan(job(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert node not in plan, (name, node)
        if name != "learned_state_outcome_forecast":
            assert "MapInPandas" not in plan, name


def test_polls_with_one_row_leave_before_revisions_are_aggregated(spark, small_dir):
    nodes = _plan(feeds.poll_revision_changes(spark, small_dir))
    assert 0 < nodes.rfind("HashAggregate") < nodes.find("Window")  # plans print the last step first
    assert nodes.count("Exchange ") == 1


def _sorted_rows(df):
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def _same(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (ra, rb)
            else:
                assert x == y, (ra, rb)


@pytest.mark.parametrize(
    "job",
    [
        lambda p, c, o: elections.national_lead_probability_from(p, c),
        lambda p, c, o: elections.win_probability_from(
            elections.state_posteriors_from(elections.state_estimates_from(p, c, o)), c
        ),
        lambda p, c, o: elections.electoral_total_distribution_from(
            elections.state_posteriors_with_bias_from(elections.state_estimates_from(p, c, o))
        ),
        lambda p, c, o: elections.pollster_house_effects_from(p, c),
        lambda p, c, o: elections.error_box_by_state_from(elections._scored_polls(p, c, o)),
    ],
    ids=["national", "win_probability", "simulated_totals", "house_effects", "error_boxes"],
)
def test_partitioning_does_not_change_results(spark, small_dir, job):
    polls = read_table(spark, small_dir, "polls")
    contests = read_table(spark, small_dir, "contests")
    outcomes = read_table(spark, small_dir, "outcomes")
    one = job(polls.repartition(1), contests, outcomes)
    many = job(polls.repartition(7, "pollster_id"), contests.repartition(3), outcomes.repartition(5))
    _same(_sorted_rows(one), _sorted_rows(many))


values = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.floats(-1.0, 1.0, allow_nan=False)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(rows=values)
def test_grouped_pooling_equals_separate_runs(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    grouped = {r["g"]: r for r in estimate.pooled_estimate(df, "x", ["g"]).collect()}
    for g in {g for g, _ in rows}:
        alone = estimate.pooled_estimate(df.filter(F.col("g") == g), "x", []).first()
        got = grouped[g]
        assert got["n"] == alone["n"]
        assert got["avg"] == pytest.approx(alone["avg"], abs=1e-12)
        if alone["se"] is None:
            assert got["se"] is None
        else:
            assert got["se"] == pytest.approx(alone["se"], abs=1e-12)


@settings(max_examples=8, deadline=None)
@given(rows=values)
def test_histogram_counts_sum_to_group_sizes(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    sizes = {}
    for g, _ in rows:
        sizes[g] = sizes.get(g, 0) + 1
    for hist in (
        distribution.fixed_width_histogram(df, "x", ["g"], width=0.01),
        distribution.sturges_histogram(df, "x", ["g"]),
    ):
        totals = {r["g"]: r["total"] for r in hist.groupBy("g").agg(F.sum("count").alias("total")).collect()}
        assert totals == sizes


def test_command_line_runs_a_job_and_lists_them(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "result")
    assert cli.main(["national_lead_probability", small_dir, out]) == 0
    written = spark.read.parquet(out)
    expected = elections.national_lead_probability(spark, small_dir)
    assert written.columns == expected.columns
    assert written.count() == expected.count()
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "state_win_probability\t" in listed and "ingest_poll_releases\t" in listed


def test_every_job_runs_on_odd_rows_with_a_stable_schema(spark, odd_dir, small_dir):
    for name, job in cli.jobs().items():
        odd = job(spark, odd_dir)
        odd.write.format("noop").mode("overwrite").save()
        assert odd.schema == job(spark, small_dir).schema, name


def test_command_line_rejects_unknown_jobs_and_missing_arguments():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "in", "out"])
    with pytest.raises(SystemExit):
        cli.main(["national_lead_probability"])
