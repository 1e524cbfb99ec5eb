"""Identity resolution: find employee IDs that belong to the same person."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.text import blank_to_null, is_missing
from shiftlake.operators.components import components_by_shared_token
from shiftlake.operators.joins import join_on
from shiftlake.operators.similarity import similar_pairs
from shiftlake.runtime import checkpoint
from shiftlake.schemas import EMPLOYEE_ID

# Sites enter this birth date when they do not know the real one.
PLACEHOLDER_DOB = date(1900, 1, 1)
MIN_PHONE_DIGITS = 7


def probable_duplicate_employees(
    employees_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return ID pairs with the same birth date and a name edit distance of at most ``max_edits``."""
    normalized_name = F.lower(F.trim(F.concat_ws(" ", "first_name", "last_name")))
    candidates_df = (
        _drop_missing_ids(employees_df)
        .filter(F.col("dob") > F.lit(PLACEHOLDER_DOB.isoformat()).cast("date"))
        .select(F.col(EMPLOYEE_ID).alias("id"), normalized_name.alias("text"), "dob")
        .filter(F.col("text") != "")
    )
    pairs_df = similar_pairs(candidates_df, ["dob"], max_edits)
    return pairs_df.toDF("employee_a", "employee_b", "dob", "name_distance")


def linked_employee_ids(employees_df: DataFrame) -> DataFrame:
    """Group employee IDs into connected components by shared work email or cell phone.

    Each ID is returned with its component's minimum ID (``person_id``) and size (``linked_ids``).
    Short and all-zero phone numbers are ignored.
    """
    email = blank_to_null(F.lower(F.trim("work_email")))
    digits = F.regexp_replace("cell_phone", "[^0-9]", "")
    phone = F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
    contact_tokens = F.array(
        F.concat(F.lit("email:"), email), F.concat(F.lit("phone:"), phone)
    )
    nodes_df = checkpoint(
        _drop_missing_ids(employees_df).select(
            F.col(EMPLOYEE_ID).alias("node"),
            F.array_compact(contact_tokens).alias("tokens"),
        )
    )
    components_df = components_by_shared_token(
        nodes_df.select("node", F.explode("tokens").alias("token"))
    )
    labeled_df = join_on(nodes_df, components_df, ["node"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    return join_on(
        labeled_df, components_df.groupBy("component").count(), ["component"], "left"
    ).select(
        F.col("node").alias(EMPLOYEE_ID),
        F.col("component").alias("person_id"),
        (F.zeroifnull("count") + 1).alias("linked_ids"),
    )


def _drop_missing_ids(employees_df: DataFrame) -> DataFrame:
    return employees_df.filter(~is_missing(F.col(EMPLOYEE_ID)))
