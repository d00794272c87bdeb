"""Composite key columns for exam entities.

`user_id` comes first where present: Spark sorts fastest with a high-cardinality leading column.
"""

SUBJECT_KEY = ["exam_id", "subject_id"]
QUESTION_KEY = ["exam_id", "subject_id", "item_no"]
SITTING_KEY = ["user_id", "exam_id"]
SHEET_KEY = ["user_id", "exam_id", "subject_id"]
ANSWER_KEY_COLUMNS = ["user_id", "exam_id", "subject_id", "item_no"]
