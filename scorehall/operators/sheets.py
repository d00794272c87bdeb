"""Validate the JSON payloads of answer sheets and flatten them into answers.

There are three parsing modes:

* strict, for the batch ingest;
* lenient, which also accepts blank and boolean item numbers;
* candidate refresh, where each element specifies its subject and parsing stops at the first null
  element.

Parsing is the most expensive step of any job, so `read_cells` and `read_candidate_cells` return
everything about a sheet from a single parse. A *cell* is the exploded row for one element, or a
placeholder with a null `element_no` for a sheet that has none. Nothing here shuffles payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from scorehall import rules
from scorehall.functions.json_values import (
    ARRAY,
    MALFORMED,
    OTHER_JSON,
    parse_objects,
    parse_integer,
)

# Reasons why a sheet can't be fully parsed.
MALFORMED_JSON = "malformed_json"
NULL_ELEMENT = "null_element"

# Validation outcomes that determine whether an exam's sheets can be ingested.
OK = "ok"
NO_DATA = "no_data"
NO_VALID_PAYLOAD = "no_valid_payload"

ELEMENT_COLUMNS = [
    "submission_id",
    "element_no",
    "user_id",
    "exam_id",
    "subject_id",
    "item_no",
    "status",
    "answer",
    "track",
]

_TEXT_FIELDS = (rules.STATUS_FIELD, rules.ANSWER_FIELD, rules.TRACK_FIELD)


def parse_sheets(
    sheets: DataFrame,
    numeric_fields: Sequence[str] = (),
    text_fields: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Add each sheet's `payload_kind`, and its `elements` with the given fields."""
    parsed = parse_objects(col("payload"), numeric_fields, text_fields, lenient)
    # The generator ensures each payload is parsed once, however many later filters reference it.
    return sheets.select("*", inline(array(parsed)).alias("payload_kind", "elements"))


def is_valid_json() -> Column:
    """Return whether a parsed sheet, or a cell's source sheet, is valid JSON of any type."""
    return col("payload_kind").isin(ARRAY, OTHER_JSON)


def is_first_cell() -> Column:
    """Return whether a cell is the first of its sheet. Every sheet has exactly one such cell."""
    return coalesce("element_no", lit(0)) == 0


def parse_answers(sheets: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse all answer fields from the sheets' payloads."""
    return parse_sheets(sheets, [rules.ITEM_FIELD], _TEXT_FIELDS, lenient)


def explode_cells(parsed_sheets: DataFrame, lenient: bool = False) -> DataFrame:
    """Explode the output of `parse_answers` into cells. Unusable cells have a null `item_no`."""
    return _explode_elements(parsed_sheets, col("elements"), _answer_columns(lenient))


def read_cells(sheets: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse the sheets and explode them into cells. Unusable cells have a null `item_no`."""
    return explode_cells(parse_answers(sheets, lenient), lenient)


def deduplicate_items(parsed_sheets: DataFrame) -> DataFrame:
    """Keep the last element per item in the output of `parse_answers`. Order isn't preserved."""
    raw_items = col("elements")[rules.ITEM_FIELD]
    items = col("items")
    cast_items = raw_items.try_cast("array<int>")
    parsed_items = transform(raw_items, lambda text: parse_integer(text, "int"))
    item_numbers = when(
        cast_items.cast("array<string>") == raw_items, cast_items
    ).otherwise(parsed_items)

    def with_index(item: Column, index: Column) -> Column:
        return struct(item.alias("item"), index.alias("place"))

    def get_element_if_last(entry: Column, next_entry: Column) -> Column:
        return when(
            ~entry["item"].eqNullSafe(next_entry["item"]),
            get("elements", entry["place"]),
        )

    sorted_items = sort_array(transform(items, with_index))
    n_items = array_size(items)
    deduplicated = zip_with(
        sorted_items, F.slice(sorted_items, 2, n_items), get_element_if_last
    )
    has_duplicates = array_size(array_distinct(items)) < n_items
    sheets_with_items = parsed_sheets.select(
        "*", explode(array(item_numbers)).alias("items")
    )
    elements = when(has_duplicates, deduplicated).otherwise(col("elements"))
    return sheets_with_items.withColumn("elements", elements).drop("items")


def filter_usable_answers(cells: DataFrame) -> DataFrame:
    """Filter the output of `read_cells` to answers with a valid item number."""
    return cells.filter(col("item_no").isNotNull()).select(ELEMENT_COLUMNS)


def explode_answers(sheets: DataFrame, lenient: bool = False) -> DataFrame:
    """Return one row per element with a valid item number, using the sheet's subject."""
    return filter_usable_answers(read_cells(sheets, lenient))


def answer_count(lenient: bool = False) -> Column:
    """Count the rows that `explode_answers` would return for a parsed sheet."""
    items = col("elements")[rules.ITEM_FIELD]
    valid_items = F.filter(
        items, lambda item: parse_integer(item, "int", lenient).isNotNull()
    )
    return coalesce(array_size(valid_items), lit(0)).cast("bigint")


def with_answer_count(sheets: DataFrame) -> DataFrame:
    """Add `n_answers`, the number of rows that `explode_answers` would return for each sheet."""
    parsed = parse_sheets(sheets, [rules.ITEM_FIELD])
    return parsed.select(*sheets.columns, answer_count().alias("n_answers"))


def payload_stats(parsed_sheets: DataFrame, exams: DataFrame) -> DataFrame:
    """Return each exam's sheet count, valid JSON count (any JSON type) and validation outcome."""
    counts = parsed_sheets.groupBy("exam_id").agg(
        count("*").alias("source_rows"),
        count_if(is_valid_json()).alias("valid_json_rows"),
    )
    outcome = (
        when(col("source_rows") == 0, NO_DATA)
        .when(col("valid_json_rows") == 0, NO_VALID_PAYLOAD)
        .otherwise(OK)
    )
    per_exam = exams.select("exam_id").join(counts, "exam_id", "left").fillna(0)
    return per_exam.select(
        "exam_id", outcome.alias("outcome"), "source_rows", "valid_json_rows"
    )


def read_candidate_cells(sheets: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Parse the sheets into cells using the candidate refresh rules.

    `subject_id` comes from the element. Sheet-level values are in `sheet_subject_id` and
    `sheet_track`, and `reason` and `elements_read` describe any payload error. With `keep_payload`,
    the first cell of each sheet includes its `payload`.
    """
    numeric_fields = [rules.SUBJECT_FIELD, rules.ITEM_FIELD]
    parsed = _with_payload_errors(
        parse_sheets(sheets, numeric_fields, _TEXT_FIELDS, lenient=True)
    )
    readable_elements = coalesce(
        F.slice("elements", 1, col("elements_read")), "elements"
    )
    columns = {
        "sheet_subject_id": col("subject_id"),
        "sheet_track": col("track"),
        "subject_id": parse_integer(
            col("element")[rules.SUBJECT_FIELD], "bigint", lenient=True
        ),
        **_answer_columns(lenient=True),
    }
    return (_explode_with_payload if keep_payload else _explode_elements)(
        parsed, readable_elements, columns
    )


def extract_sheets(candidate_cells: DataFrame) -> DataFrame:
    """Recover the source sheets from `read_candidate_cells` output produced with `keep_payload`."""
    sheet_columns = {"subject_id": col("sheet_subject_id"), "track": col("sheet_track")}
    return candidate_cells.filter(is_first_cell()).withColumns(sheet_columns)


def extract_payload_errors(candidate_cells: DataFrame) -> DataFrame:
    """Return the same rows as `invalid_payloads`, from `read_candidate_cells` output."""
    first_cells = candidate_cells.filter(is_first_cell())
    return _select_invalid_sheets(
        first_cells.withColumn("subject_id", col("sheet_subject_id"))
    )


def explode_candidate_answers(sheets: DataFrame) -> DataFrame:
    """Return one row per element before a sheet's first null, using the element's subject."""
    return (
        read_candidate_cells(sheets).dropna(subset="element_no").select(ELEMENT_COLUMNS)
    )


def invalid_payloads(sheets: DataFrame) -> DataFrame:
    """Return sheets that can't be fully parsed, with the reason and the number of elements read."""
    return _select_invalid_sheets(_with_payload_errors(parse_sheets(sheets)))


def _explode_elements(
    parsed_sheets: DataFrame, elements: Column, columns: dict[str, Column]
) -> DataFrame:
    cells = parsed_sheets.select(
        "*", posexplode_outer(elements).alias("element_no", "element")
    )
    return cells.withColumns(columns).drop("payload", "elements", "element")


def _explode_with_payload(
    parsed_sheets: DataFrame, elements: Column, columns: dict[str, Column]
) -> DataFrame:
    """Zip the payload with the elements before exploding, to avoid copying it to every row."""
    payload = array("payload").alias("payload")
    zipped = arrays_zip(coalesce(elements, array()).alias("element"), payload)
    sheets_with_size = parsed_sheets.withColumn("n_elements", array_size(elements))
    cells = sheets_with_size.select(
        "*", posexplode_outer(zipped).alias("place", "cell")
    ).drop("payload")
    element_no = when(col("place") < col("n_elements"), col("place"))
    cells = cells.select("*", "cell.*", element_no.alias("element_no")).withColumns(
        columns
    )
    return cells.drop("elements", "element", "n_elements", "place", "cell")


def _answer_columns(lenient: bool) -> dict[str, Column]:
    """Build the answer columns from `element`. A missing track falls back to the sheet's track."""
    element, empty = col("element"), lit("")
    text_columns = {
        "status": coalesce(element[rules.STATUS_FIELD], empty),
        "answer": coalesce(element[rules.ANSWER_FIELD], empty),
        "track": coalesce(nullif(element[rules.TRACK_FIELD], empty), "track", empty),
    }
    unquoted = {name: replace(text, lit('"')) for name, text in text_columns.items()}
    return {
        "item_no": parse_integer(element[rules.ITEM_FIELD], "int", lenient),
        **unquoted,
    }


def _with_payload_errors(parsed_sheets: DataFrame) -> DataFrame:
    """Add `reason` and `elements_read`, which are both null for a sheet without errors."""
    is_malformed = col("payload_kind") == MALFORMED
    first_null = array_position(transform("elements", isnull), True)
    n_read = when(is_malformed, 0).when(first_null > 0, first_null - 1).cast("int")
    reason = when(is_malformed, MALFORMED_JSON).when(first_null > 0, NULL_ELEMENT)
    return parsed_sheets.withColumns({"reason": reason, "elements_read": n_read})


def _select_invalid_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.filter(col("reason").isNotNull()).select(
        "submission_id", "exam_id", "user_id", "subject_id", "reason", "elements_read"
    )
