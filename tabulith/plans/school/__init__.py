"""Analytics on school district enrolment and on college courses, students and teachers."""
