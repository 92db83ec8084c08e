"""Reading the former-applicant training extract from its semicolon-separated CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import DROPOUT_TRAINING

# Column headers of the CSV export, by table column (one export header ends in a tab,
# so headers are compared after trimming).
CSV_HEADERS = {
    "marital_status": "Marital status", "application_mode": "Application mode",
    "application_order": "Application order", "course": "Course",
    "daytime_evening_attendance": "Daytime/evening attendance",
    "previous_qualification": "Previous qualification",
    "previous_qualification_grade": "Previous qualification (grade)", "nacionality": "Nacionality",
    "mothers_qualification": "Mother's qualification", "fathers_qualification": "Father's qualification",
    "mothers_occupation": "Mother's occupation", "fathers_occupation": "Father's occupation",
    "admission_grade": "Admission grade", "displaced": "Displaced",
    "educational_special_needs": "Educational special needs", "debtor": "Debtor",
    "tuition_fees_up_to_date": "Tuition fees up to date", "gender": "Gender",
    "scholarship_holder": "Scholarship holder", "age_at_enrollment": "Age at enrollment",
    "international": "International",
    "curricular_units_1st_sem_enrolled": "Curricular units 1st sem (enrolled)",
    "curricular_units_1st_sem_approved": "Curricular units 1st sem (approved)",
    "curricular_units_1st_sem_grade": "Curricular units 1st sem (grade)",
    "curricular_units_2nd_sem_approved": "Curricular units 2nd sem (approved)",
    "unemployment_rate": "Unemployment rate", "inflation_rate": "Inflation rate", "gdp": "GDP",
    "target": "Target",
}


def read_training_csv(spark: SparkSession, path: str, required: tuple[str, ...] = ("target",)) -> DataFrame:
    """Read the ``;`` export as text, match trimmed headers to table columns and cast each
    numeric column to its declared type (malformed values become null; text is kept as is). ``record_id`` is taken
    from a column of that name when present, else numbered from the file order.
    A required column that is missing is an error; the row count is not checked."""
    raw = spark.read.option("sep", ";").option("header", True).option("inferSchema", False).csv(path)
    by_header = {c.strip().lower(): c for c in raw.columns}
    types = {f.name: f.dataType for f in DROPOUT_TRAINING.fields}
    cols, missing = [], []
    for name, header in CSV_HEADERS.items():
        source = by_header.get(header.lower()) or by_header.get(name)
        if source is None:
            missing.append(name)
            cols.append(F.lit(None).cast(types[name]).alias(name))
        else:
            if types[name].simpleString() == "string":
                cols.append(F.col(f"`{source}`").alias(name))
            else:
                cols.append(F.expr(f"try_cast(trim(`{source}`) AS {types[name].simpleString()})").alias(name))
    bad = [c for c in required if c in missing]
    if bad:
        raise ValueError(f"training export lacks required columns: {bad}")
    if "record_id" in by_header:
        rid = F.expr(f"try_cast(`{by_header['record_id']}` AS BIGINT)")
    else:
        rid = F.monotonically_increasing_id() + 1
    return raw.select(rid.alias("record_id"), *cols)
