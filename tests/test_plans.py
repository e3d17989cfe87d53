"""Physical-plan properties: pushed filters, no cartesian products outside the
all-pairs distance job, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from claustro.plans import campus, listings, pages, progress, stats, table_rules, text_search, views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [listings.students_born_between, listings.students_balance_between,
                                 listings.professors_hired_recently, pages.enrolment_keyset_page])
def test_filters_reach_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan.split("FileScan")[1]


@pytest.mark.parametrize("job", [views.build_academic_view, stats.monthly_subject_grouping_sets, stats.monthly_subject_mean,
                                 text_search.surname_trigram_join, text_search.code_edit_join,
                                 campus.students_inside_classrooms, pages.student_list_page, views.subject_seat_status])
def test_no_cartesian_product_or_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(listings.low_balance_students(spark, sf001))
    assert "ReadSchema: struct<id:bigint,saldo:decimal(10,2)>" in plan


def test_page_is_a_top_k(spark, sf001):
    plan = _plan(pages.student_list_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job, column", [
    (pages.student_list_page, "fecha_nacimiento"), (pages.professor_list_page, "fecha_contratacion"), (pages.subject_list_page, "precio"),
    (pages.enrolment_list_page, "fecha_matricula"), (pages.academic_view_page, "fecha_matricula"),
    (pages.enrolment_keyset_page, "fecha_matricula"), (pages.audit_log_search, "fecha_hora")])
def test_every_page_pushes_its_range_to_the_scan(spark, sf001, job, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # long lists of filters are cut short otherwise
    plan = _plan(job(spark, sf001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.split("PushedFilters: ")[1].split("ReadSchema")[0] for line in plan.split("\n") if "PushedFilters" in line]
    assert any(f"Than({column}" in p or f"OrEqual({column}" in p for p in pushed)


@pytest.mark.parametrize("job", [pages.student_list_page, pages.professor_list_page, pages.subject_list_page])
def test_list_pages_count_only_children_of_shown_parents(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "LeftSemi, BuildRight" in plan


def test_own_rules_of_a_table_share_one_scan(spark, sf001):
    """Enrolments are read for their own rules, twice for each kind of repeated value, and once for each foreign key."""
    plan = _plan(table_rules.check_constraints(spark, sf001))
    assert sum("FileScan" in line and "/matriculas" in line for line in plan.split("\n")) <= 7


def test_surname_pairs_are_compared_where_they_meet(spark, sf001):
    """Nothing is dealt again after the candidates are joined, of which there are far more than similar pairs."""
    plan = _plan(text_search.surname_trigram_join(spark, sf001)).split("\n")
    joined = next(k for k, line in enumerate(plan) if "Join" in line)
    assert "part" in plan[joined] and not any("Exchange" in line for line in plan[:joined])


@pytest.mark.parametrize("job", [progress.student_transcripts, progress.cohort_activity_by_year])
def test_enrolments_are_grouped_before_any_join(spark, sf001, job):
    """Else all enrolments of one student would meet in one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with student tables too large to send around
    lines = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    at = next(k for k, line in enumerate(lines) if "Relation" in line and "fecha_matricula" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            above, level = [*above, line.lstrip(" :+-").split(" ")[0]], depth(line)
    assert "Aggregate" in above[:above.index("Join")]
