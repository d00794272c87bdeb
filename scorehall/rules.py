"""Marking rules: all constants that determine a candidate's result."""

# Marking schemes.
CIVIL_SERVICE = "civil_service"
SIMAK_UI = "simak_ui"
UM_UGM = "um_ugm"
TKA = "tka"
UMPTKIN = "umptkin"
WEIGHTED = "weighted"

# Maps trimmed, lowercase exam types to schemes. Any other type defaults to WEIGHTED.
SCHEME_OF_TYPE = {
    "kedinasan": CIVIL_SERVICE,
    "cpns": CIVIL_SERVICE,
    "skd": CIVIL_SERVICE,
    "simak ui": SIMAK_UI,
    "um ugm": UM_UGM,
    "tka": TKA,
    "umptkin": UMPTKIN,
}

# Schemes grouped by how they determine correct answers.
SCORED_BY_COUNTERS = (CIVIL_SERVICE, SIMAK_UI)
SCORED_BY_KEY = (UM_UGM,)
SCORED_BY_STATUS = (TKA, UMPTKIN, WEIGHTED)
SCORED_BY_ANSWERS = SCORED_BY_KEY + SCORED_BY_STATUS

# Field names of each element in a sheet's JSON payload, as sent by clients.
SUBJECT_FIELD = "id_mapel"
ITEM_FIELD = "no_soal"
STATUS_FIELD = "status"
ANSWER_FIELD = "jawaban"
TRACK_FIELD = "peminatan"

# Statuses of an attempted question. Any other status counts as unattempted.
CORRECT = "benar"
WRONG = "salah"

# The options of a multiple-choice question.
OPTIONS = "ABCDE"

# Default tracks for candidates who don't specify one.
DEFAULT_TRACK = "Saintek"
COUNTER_TRACK = "ipc"

# Bounds on a subject's point budget, which increases with its difficulty.
MIN_BUDGET = 9.5
MAX_BUDGET = 10.0
DEFAULT_DIFFICULTY = 0.5

# Reasons reported when an exam keeps its stored weights.
SKIPPED_FOR_CIVIL_SERVICE = "not_required_for_kedinasan"
SKIPPED_FOR_SIMAK_UI = "not_required_for_simak_ui"
SKIPPED_AS_WEIGHTED = "all_soal_already_weighted"

# Scoring constants for the schemes scored by status.
POINTS_PER_WEIGHT = 100
SUBJECTS_PER_EXAM = 7
TKA_POINTS = 5

# Marks for schemes with negative marking, and the full marks that scale to the top score.
CORRECT_MARKS = 4
WRONG_MARKS = -1
APTITUDE_MARKS = 1
UM_UGM_FULL_MARKS = 360
SIMAK_UI_FULL_MARKS = 420
TOP_SCORE = 1000

# Aptitude tests have no negative marking. They are identified by subject ID or name.
APTITUDE_SUBJECT_ID = 51
APTITUDE_SUBJECT_NAME = "TPA"

# Civil service points per correct answer, and the subject whose counter already holds points.
CIVIL_SERVICE_POINTS = 5
POINTS_SUBJECT_ID = 69

# Totals are tied if they are equal when rounded to this many decimal places.
RANK_DECIMALS = 4

# Default year written to ranking rows. Can be overridden per job.
EXAM_YEAR = 2026
