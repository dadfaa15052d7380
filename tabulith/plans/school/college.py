"""Analytical queries on college courses, students and teachers.

Expected columns: `students` has `student_id`, `student_name` and `dob`; `enrolments` has `student_id` and `course_id`;
`assignments` has `teacher_id` and `course_id`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, left, lit, when, year


def find_popular_courses(enrolments: DataFrame, min_students: int = 3) -> DataFrame:
    """Return the courses with at least `min_students` distinct students."""
    courses = (
        enrolments.filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            count_distinct("student_id").alias("students"),
            count("*").alias("enrolments"),
        )
    )
    return courses.filter(col("students") >= min_students)


def find_teachers_with_min_courses(
    assignments: DataFrame, min_courses: int = 2
) -> DataFrame:
    """Return the teachers with at least `min_courses` teaching assignments."""
    teachers = assignments.groupBy("teacher_id").agg(
        count("teacher_id").alias("courses")
    )
    return teachers.filter(col("courses") >= min_courses)


def find_multi_teacher_students(
    students: DataFrame, enrolments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the students who have more than one distinct teacher across their courses."""
    student_teachers = enrolments.join(assignments, "course_id")
    counts = (
        student_teachers.groupBy("student_id")
        .agg(count_distinct("teacher_id").alias("teachers"))
        .filter("teachers > 1")
    )
    return students.join(counts, "student_id").select(
        "student_id", "student_name", "teachers"
    )


def compute_department_ages(
    students: DataFrame,
    enrolments: DataFrame,
    as_of: date,
    older_than: float = 20,
    weight_column: str | None = None,
) -> DataFrame:
    """Return the departments whose average student age, weighted by enrolment count, exceeds `older_than`.

    The department is the first two letters of the course code, and age is the difference in calendar years.
    `weight_column` optionally names a column holding the number of enrolments each row represents.
    """
    department = left("course_id", lit(2)).alias("department")
    per_student = enrolments.groupBy("student_id", department).agg(
        F.sum(weight_column or lit(1)).alias("count")
    )
    age = as_of.year - year("dob")
    age_weight = when(age.isNotNull(), col("count"))
    departments = (
        per_student.join(students, "student_id")
        .groupBy("department")
        .agg(
            F.sum("count").alias("student_count"),
            (F.sum(age * age_weight) / F.sum(age_weight)).alias("average_age"),
        )
    )
    return departments.filter(col("average_age") > older_than)


def count_birthdays_in_month(students: DataFrame, month: int) -> DataFrame:
    """Count the distinct students born in `month`, grouped by date of birth."""
    born_in_month = students.filter(F.month("dob") == month)
    return born_in_month.groupBy("dob").agg(
        count_distinct("student_id").alias("students")
    )
