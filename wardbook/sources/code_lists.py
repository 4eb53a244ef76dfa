"""Parse the code-list file, a small text file with a section for each of the three admission and discharge code sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.sources.encounter_csv import try_parse_integer

# Section NAME starts at the header line "NAME_id,description" and lists the codes for column NAME_id.
SECTIONS = ("admission_type", "discharge_disposition", "admission_source")

# Admission type codes for emergency, urgent and trauma admissions.
UNPLANNED_ADMISSIONS = (1, 2, 7)
# Disposition codes for discharge to home without further care, and for death or hospice care, respectively.
HOME_DISPOSITIONS = (1,)
FINAL_DISPOSITIONS = (11, 13, 14, 19, 20, 21)

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_code_lists(lines_df: DataFrame) -> DataFrame:
    """Parse the file's entries into ``section``, ``line_no``, ``code`` and ``description``.

    Lines before the first header are ignored, and a repeated header discards that section's earlier entries.
    Entries are split on the first comma only. Rows with a non-integer code are kept with a null ``code``.
    """
    header_to_section = {f"{section}_id,description": section for section in SECTIONS}
    # An unpartitioned window is safe here: the file has a few dozen codes and does not grow with the number of stays.
    running_window = Window.orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header_line_no = F.when(F.col("opens").isNotNull(), F.col("line_no"))
    fields = F.split("text", ",", 2)
    return (
        lines_df.select(
            "line_no",
            F.regexp_replace("line_text", _OUTER_WHITE_SPACE, "").alias("text"),
        )
        .filter("text <> ''")
        .withColumn("opens", F.expr(sql.translate("text", header_to_section)))
        .withColumn("section", F.last("opens", ignorenulls=True).over(running_window))
        .withColumn(
            "last_header", F.max(header_line_no).over(Window.partitionBy("section"))
        )
        .filter("line_no > last_header")
        .select(
            "section",
            "line_no",
            try_parse_integer(fields[0]).alias("code"),
            F.get(fields, 1).alias("description"),
        )
    )


def get_code_labels(entries_df: DataFrame) -> DataFrame:
    """Return one description per ``section`` and non-null ``code``, keeping the first entry for duplicate codes."""
    return (
        entries_df.filter("code IS NOT NULL")
        .groupBy("section", "code")
        .agg(F.min_by("description", "line_no").alias("description"))
    )
