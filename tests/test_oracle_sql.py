"""Each job equals its reference SQL run by DuckDB over the same Parquet files,
on the small folder and on the folder with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from claustro.plans import  listings, pages, progress, stats, views
from sql_compare import assert_same_rows

CASES = [
    (listings.students_by_surname_prefix, listings.STUDENTS_BY_SURNAME_PREFIX_SQL),
    (listings.subjects_by_code_prefix, listings.SUBJECTS_BY_CODE_PREFIX_SQL),
    (listings.professors_by_department_text, listings.PROFESSORS_BY_DEPARTMENT_TEXT_SQL),
    (listings.students_born_between, listings.STUDENTS_BORN_BETWEEN_SQL),
    (listings.students_balance_between, listings.STUDENTS_BALANCE_BETWEEN_SQL),
    (listings.six_credit_subjects_over_200, listings.SIX_CREDIT_SUBJECTS_OVER_200_SQL),
    (listings.professors_hired_recently, listings.PROFESSORS_HIRED_RECENTLY_SQL),
    (listings.enrolments_by_pass_mark, listings.ENROLMENTS_BY_PASS_MARK_SQL),
    (listings.low_balance_students, listings.LOW_BALANCE_STUDENTS_SQL),
    (listings.student_full_names, listings.STUDENT_FULL_NAMES_SQL),
    (listings.distinct_departments, listings.DISTINCT_DEPARTMENTS_SQL),
    (listings.table_row_counts, listings.TABLE_ROW_COUNTS_SQL),
    (listings.students_by_requested_ids, listings.STUDENTS_BY_REQUESTED_IDS_SQL),
    (listings.enrolments_in_date_range, listings.ENROLMENTS_IN_DATE_RANGE_SQL),
    (listings.passed_in_date_range_top20, listings.PASSED_IN_DATE_RANGE_TOP20_SQL),
    (views.build_academic_view, views.BUILD_ACADEMIC_VIEW_SQL),
    (views.enrolment_detail, views.ENROLMENT_DETAIL_SQL),
    (views.student_enrolment_lists, views.STUDENT_ENROLMENT_LISTS_SQL),
    (views.subject_student_lists, views.SUBJECT_STUDENT_LISTS_SQL),
    (views.enrolments_per_student, views.ENROLMENTS_PER_STUDENT_SQL),
    (views.students_per_subject, views.STUDENTS_PER_SUBJECT_SQL),
    (views.subjects_per_professor, views.SUBJECTS_PER_PROFESSOR_SQL),
    (views.subject_seat_status, views.SUBJECT_SEAT_STATUS_SQL),
    (views.vendor_part_catalog, views.VENDOR_PART_CATALOG_SQL),
    (views.parts_with_drawing_flag, views.PARTS_WITH_DRAWING_FLAG_SQL),
    (views.catalog_lists, views.CATALOG_LISTS_SQL),
    (views.load_part_drawings, views.LOAD_PART_DRAWINGS_SQL),
    (views.enrolment_history_per_student, views.ENROLMENT_HISTORY_PER_STUDENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


CASES2 = [
    (pages.student_list_page, pages.STUDENT_LIST_PAGE_SQL),
    (pages.professor_list_page, pages.PROFESSOR_LIST_PAGE_SQL),
    (pages.subject_list_page, pages.SUBJECT_LIST_PAGE_SQL),
    (pages.enrolment_list_page, pages.ENROLMENT_LIST_PAGE_SQL),
    (pages.academic_view_page, pages.ACADEMIC_VIEW_PAGE_SQL),
    (pages.enrolment_keyset_page, pages.ENROLMENT_KEYSET_PAGE_SQL),
    (pages.audit_log_search, pages.AUDIT_LOG_SEARCH_SQL),
    (stats.quarterly_grade_totals, stats.QUARTERLY_GRADE_TOTALS_SQL),
    (stats.monthly_student_rollup, stats.MONTHLY_STUDENT_ROLLUP_SQL),
    (stats.monthly_subject_grouping_sets, stats.MONTHLY_SUBJECT_GROUPING_SETS_SQL),
    (stats.monthly_subject_mean, stats.MONTHLY_SUBJECT_MEAN_SQL),
    (stats.top3_subjects_per_month, stats.TOP3_SUBJECTS_PER_MONTH_SQL),
    (stats.subject_pass_rates, stats.SUBJECT_PASS_RATES_SQL),
    (stats.subject_fill_by_month, stats.SUBJECT_FILL_BY_MONTH_SQL),
    (pages.audit_activity_by_month, pages.AUDIT_ACTIVITY_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES2, ids=[c[0].__name__ for c in CASES2])
@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_pages_and_stats_match_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_related_subjects_with_students_of_very_many(spark, request, monkeypatch, folder):
    """The pairs of the students with most subjects are counted without being written out."""
    monkeypatch.setattr(progress, "BUSY_SUBJECTS", 3)
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(progress.related_subjects(spark, data_dir), progress.RELATED_SUBJECTS_SQL, data_dir)


def test_related_subjects_find_sizes_without_sorting_pairs(spark, sf001):
    """Pairs outnumber subjects by far: they meet the subjects' sizes in hash joins, before they are doubled."""
    plan = progress.related_subjects(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    assert plan.index("Generate explode(array(struct(") < plan.index("ShuffledHashJoin")
