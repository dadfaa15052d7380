from datetime import date

from tabulith.plans.school import college, districts
from tests.comparing import assert_rows

STUDENTS = [
    (1, "Ada", date(2000, 4, 30)),
    (2, "Ada", date(2010, 4, 1)),
    (3, None, None),
]
ENROLMENTS = [
    (1, "CS1"),
    (1, "CS1"),
    (1, "CS2"),
    (2, "CS1"),
    (3, "CS1"),
    (None, "CS1"),
    (2, "M1"),
    (9, "CS2"),
]
ASSIGNMENTS = [
    ("tom", "CS1"),
    ("uma", "CS2"),
    ("tom", "M1"),
    (None, "M1"),
    (None, "M2"),
]


def test_college_queries(frame):
    students = frame("student_id int, student_name string, dob date", *STUDENTS)
    enrolments = frame("student_id int, course_id string", *ENROLMENTS)
    assignments = frame("teacher_id string, course_id string", *ASSIGNMENTS)
    assert_rows(college.find_popular_courses(enrolments), [("CS1", 3, 5)])
    assert_rows(college.find_teachers_with_min_courses(assignments), [("tom", 2)])
    assert_rows(
        college.find_multi_teacher_students(students, enrolments, assignments),
        [(1, "Ada", 2)],
    )
    assert_rows(
        college.compute_department_ages(students, enrolments, date(2024, 1, 1)),
        [("CS", 5, 21.5)],
    )
    assert_rows(
        college.count_birthdays_in_month(students, 4),
        [(date(2000, 4, 30), 1), (date(2010, 4, 1), 1)],
    )


def test_city_totals_parse_and_sum_string_counts(frame):
    rows = [
        ("A", "AUSTIN ISD", "1,200"),
        ("A", "X AUSTIN", "<10"),
        ("A", "Austin", "5"),
        ("A", "AUSTIN", ""),
    ]
    enrolments = frame(
        "school string, district string, total string", *rows, ("", "AUSTIN", "5")
    )
    totals = districts.compute_city_totals(
        enrolments.selectExpr("*", "1 AS grade", "2020 AS school_year"), "AUSTIN"
    )
    assert_rows(totals, [("A", 1, 2020, 1210)])
