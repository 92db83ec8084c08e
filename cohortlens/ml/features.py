"""Training rows and engineered features of the former-applicant extract.

Fitted encoders (frequencies, means and deviations, vocabularies) are small
tables learned with one grouped aggregation and applied by joins or by
literal maps, so fitting and applying both run distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import category_text

# The 21 enrolment-time columns of the binary dropout model, in model order.
ENROLMENT_COLUMNS = [
    "marital_status", "application_mode", "application_order", "course",
    "daytime_evening_attendance", "previous_qualification", "previous_qualification_grade",
    "nacionality", "mothers_qualification", "fathers_qualification", "mothers_occupation",
    "fathers_occupation", "admission_grade", "displaced", "educational_special_needs", "debtor",
    "tuition_fees_up_to_date", "gender", "scholarship_holder", "age_at_enrollment", "international",
]
LEAKAGE_PREFIX = "curricular_units"
CONTINUOUS_COLUMNS = ["previous_qualification_grade", "admission_grade", "age_at_enrollment", "grade_gap"]
FREQUENCY_COLUMNS = ["course", "application_mode", "previous_qualification", "nacionality",
                     "mothers_qualification", "fathers_qualification", "mothers_occupation",
                     "fathers_occupation"]

# The fourteen stage-1 student features of the dropout forest, in model order.
STAGE1_FEATURES = [
    "age_at_enrollment", "entry_gpa", "weekly_work_hours", "family_support", "gender_enc",
    "is_part_time", "has_external_work", "in_research_group", "is_cross_discipline", "is_phd",
    "region_enc", "discipline_group_enc", "funding_enc", "marital_status_enc",
]
# Fixed marital-status codes shared by training and scoring.
MARITAL_CODES = {"Divorced": 0, "Married": 1, "Single": 2, "Widowed": 3}


def training_rows(raw: DataFrame) -> DataFrame:
    """Distinct records whose target, trimmed and case-folded, is dropout or graduate.

    Repeated records are exact copies sharing record_id, so one per id is kept.
    """
    t = F.lower(F.trim(F.col("target")))
    return (raw.where(t.isin("dropout", "graduate")).dropDuplicates(["record_id"])
            .withColumn("is_dropout", (t == "dropout").cast("int")))


def training_feature_map(raw: DataFrame) -> DataFrame:
    """The fourteen stage-1 features and the dropout label (1 = dropout) per record."""
    rows = training_rows(raw)
    grade = F.coalesce(F.col("admission_grade"), F.lit(130.0))
    m = F.col("marital_status")
    marital = (F.when(m == 1, "Single").when(m.isin(2, 5), "Married").when(m == 3, "Widowed")
               .when(m.isin(4, 6), "Divorced").otherwise("Single"))
    return rows.select(
        "record_id",
        F.coalesce(F.col("age_at_enrollment").cast("double"), F.lit(22.0)).alias("age_at_enrollment"),
        F.least(F.greatest((grade - 95) / 95 * 4, F.lit(0.0)), F.lit(4.0)).alias("entry_gpa"),
        F.when(F.col("debtor") == 1, 20.0).otherwise(0.0).alias("weekly_work_hours"),
        F.lit(3.0).alias("family_support"),
        F.col("gender").cast("double").alias("gender_enc"),
        F.when(F.col("daytime_evening_attendance") == 0, 1.0).otherwise(0.0).alias("is_part_time"),
        F.col("debtor").cast("double").alias("has_external_work"),
        F.lit(0.0).alias("in_research_group"), F.lit(0.0).alias("is_cross_discipline"),
        F.lit(0.0).alias("is_phd"),
        F.col("international").cast("double").alias("region_enc"),
        F.lit(0.0).alias("discipline_group_enc"),
        F.col("scholarship_holder").cast("double").alias("funding_enc"),
        marital_code(marital).alias("marital_status_enc"),
        F.col("is_dropout").alias("label"))


def marital_code(status: Column) -> Column:
    expr = F.lit(float(MARITAL_CODES["Single"]))
    for name, code in MARITAL_CODES.items():
        expr = F.when(status == name, F.lit(float(code))).otherwise(expr)
    return expr


def refuse_leakage(columns: Sequence[str]) -> None:
    bad = [c for c in columns if c.lower().startswith(LEAKAGE_PREFIX)]
    if bad:
        raise ValueError(f"leakage columns are known only after enrolment and are refused: {bad}")


def binary_training_set(raw: DataFrame, features: Sequence[str] = ENROLMENT_COLUMNS) -> DataFrame:
    """Dropout (y = 0) versus graduate (y = 1) with the enrolment-time columns."""
    refuse_leakage(features)
    missing = [c for c in list(features) + ["record_id", "target"] if c not in raw.columns]
    if missing:
        raise ValueError(f"training extract lacks required columns: {missing}")
    rows = training_rows(raw)
    return rows.select("record_id", *features, (1 - F.col("is_dropout")).alias("y"))


def basic_features(rows: DataFrame) -> DataFrame:
    """Adds grade_gap, right-closed age_bin, financial_risk and support_signal."""
    age = F.col("age_at_enrollment")
    debtor, paid = F.col("debtor"), F.col("tuition_fees_up_to_date")
    return (rows
            .withColumn("grade_gap", F.col("admission_grade") - F.col("previous_qualification_grade"))
            .withColumn("age_bin", F.when(age.isNull(), "missing").when(age <= 20, "<=20")
                        .when(age <= 24, "21-24").when(age <= 29, "25-29").when(age <= 39, "30-39")
                        .otherwise("40+"))
            .withColumn("financial_risk",
                        F.when((debtor == 1) & (paid == 0), "debtor_unpaid").when(debtor == 1, "debtor_paid")
                        .when((debtor == 0) & (paid == 0), "nodebt_unpaid").otherwise("nodebt_paid"))
            .withColumn("support_signal", F.concat(
                F.lit("scholarship_"), category_text(F.col("scholarship_holder")),
                F.lit("_displaced_"), category_text(F.col("displaced")),
                F.lit("_special_"), category_text(F.col("educational_special_needs")))))


def interaction_features(rows: DataFrame) -> DataFrame:
    def cross(a: str, b: str) -> Column:
        return F.concat(category_text(F.col(a)), F.lit("__"), category_text(F.col(b)))
    return (rows.withColumn("course_x_application_mode", cross("course", "application_mode"))
            .withColumn("course_x_scholarship", cross("course", "scholarship_holder"))
            .withColumn("debtor_x_fees", cross("debtor", "tuition_fees_up_to_date")))


def category_of(rows: DataFrame, column: str) -> Column:
    """A column's category text: coded integers in decimal, text as is; 'missing' for null."""
    if dict(rows.dtypes)[column] == "string":
        return F.coalesce(F.col(column), F.lit("missing"))
    return category_text(F.col(column))


def _long_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), category_of(rows, c).alias("category"))
                      for c in columns])
    return rows.select("record_id", F.inline(pairs))


def fit_frequencies(fit_rows: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """(column, category, freq): each category's share of the fitting rows, in one pass."""
    n = fit_rows.count()
    return (_long_categories(fit_rows, columns).groupBy("column", "category")
            .agg((F.count(F.lit(1)) / F.lit(float(n))).alias("freq")))


def apply_frequencies(rows: DataFrame, freqs: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``<column>_freq`` per column; categories unseen when fitting map to 0.

    The frequency table has one row per category seen (bounded by the
    category codes, not by the rows), so it is broadcast to the join.
    """
    long = _long_categories(rows, columns).join(F.broadcast(freqs), ["column", "category"], "left")
    wide = (long.groupBy("record_id")
            .pivot("column", list(columns)).agg(F.first(F.coalesce("freq", F.lit(0.0)))))
    wide = wide.select("record_id", *[F.col(c).alias(f"{c}_freq") for c in columns])
    return rows.select("record_id", *keep).join(wide, "record_id") if keep else wide


def frequency_encode(rows: DataFrame, fit_rows: DataFrame | None = None,
                     columns: Sequence[str] = FREQUENCY_COLUMNS) -> DataFrame:
    return apply_frequencies(rows, fit_frequencies(rows if fit_rows is None else fit_rows, columns), columns)


def categorical_columns(rows: DataFrame) -> list[str]:
    """Every column except the label, the id and the continuous ones."""
    return [c for c in rows.columns if c not in ("record_id", "y", "is_dropout", "label", "target")
            and c not in CONTINUOUS_COLUMNS and not c.lower().startswith(LEAKAGE_PREFIX)]


def fit_scaler(fit_rows: DataFrame, continuous: Sequence[str] = CONTINUOUS_COLUMNS) -> DataFrame:
    """(column, mean, std): population mean and deviation over fitting rows (std 0 -> 1)."""
    aggs = []
    for c in continuous:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    stats = fit_rows.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("mean"),
                              F.when(F.coalesce(F.col(f"{c}__s"), F.lit(0.0)) == 0, 1.0)
                              .otherwise(F.col(f"{c}__s")).alias("std")) for c in continuous])
    return stats.select(F.inline(rows))


def fit_vocabulary(fit_rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column, category, slot): the categories seen when fitting, numbered per column."""
    from pyspark.sql import Window
    seen = _long_categories(fit_rows, categorical).select("column", "category").distinct()
    return seen.withColumn("slot", F.row_number().over(
        Window.partitionBy("column").orderBy("category")) - 1)


def scale_and_one_hot_long(rows: DataFrame, scaler: DataFrame, vocabulary: DataFrame,
                           continuous: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Long (record_id, feature, value) rows: scaled continuous values (null -> 0) and one
    'column=category' row with value 1.0 per seen category; unseen categories add no row."""
    cont = (rows.select("record_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in continuous])))
        .join(F.broadcast(scaler), "column")
        .select("record_id", F.col("column").alias("feature"),
                F.coalesce((F.col("x") - F.col("mean")) / F.col("std"), F.lit(0.0)).alias("value")))
    cats = (_long_categories(rows, categorical).join(F.broadcast(vocabulary), ["column", "category"])
            .select("record_id", F.concat(F.col("column"), F.lit("="), F.col("category")).alias("feature"),
                    F.lit(1.0).alias("value")))
    return cont.unionByName(cats)


class Encoder:
    """Fitted scaling and one-hot encoding of the model columns.

    Continuous columns are centred and divided by the population deviation of
    the fitting rows (null -> 0 after scaling); categorical columns go through
    ``StringIndexer(handleInvalid='keep')`` and a ``OneHotEncoder`` that drops
    the unseen slot, so a category absent when fitting encodes as all zeros.
    """

    def __init__(self, continuous: Sequence[str], categorical: Sequence[str]):
        self.continuous = list(continuous)
        self.categorical = list(categorical)
        self.stats: dict[str, tuple[float, float]] = {}
        self.model = None

    def _prepared(self, rows: DataFrame) -> DataFrame:
        cols = [F.coalesce((F.col(c).cast("double") - F.lit(m)) / F.lit(s), F.lit(0.0)).alias(f"{c}__z")
                for c, (m, s) in self.stats.items()]
        cols += [category_of(rows, c).alias(f"{c}__t") for c in self.categorical]
        keep = [c for c in rows.columns if c in ("record_id", "y", "label", "weight", "is_dropout")]
        return rows.select(*keep, *cols)

    def fit(self, fit_rows: DataFrame) -> "Encoder":
        from pyspark.ml import Pipeline
        from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
        stats = fit_scaler(fit_rows, self.continuous).collect()
        self.stats = {r["column"]: (r["mean"] if r["mean"] is not None else 0.0, r["std"]) for r in stats}
        cats = self.categorical
        stages = []
        if cats:
            stages += [StringIndexer(inputCols=[f"{c}__t" for c in cats], outputCols=[f"{c}__i" for c in cats],
                                     handleInvalid="keep", stringOrderType="alphabetAsc"),
                       OneHotEncoder(inputCols=[f"{c}__i" for c in cats], outputCols=[f"{c}__o" for c in cats],
                                     dropLast=True)]
        stages.append(VectorAssembler(inputCols=[f"{c}__z" for c in self.continuous]
                                      + [f"{c}__o" for c in cats], outputCol="features"))
        self.model = Pipeline(stages=stages).fit(self._prepared(fit_rows))
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(self._prepared(rows))
        keep = [c for c in out.columns if c in ("record_id", "y", "label", "weight", "is_dropout")]
        return out.select(*keep, "features")


# ------------------------------------------------------------- label encoding

def fit_label_encoder(rows: DataFrame, columns: Sequence[str], bound: int = 100_000) -> dict[str, list[str]]:
    """Alphabetical vocabulary per column, always including 'Unknown'.

    All columns are unpivoted and de-duplicated in one pass; the vocabularies
    are category codes, checked against ``bound`` before they are collected,
    and are saved with the model and reused for scoring.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    seen = rows.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    got = seen.limit(bound + 1).collect()
    if len(got) > bound:
        raise ValueError(f"more than {bound} categories; label codes need a bounded vocabulary")
    vocab = {c: {"Unknown"} for c in columns}
    for r in got:
        vocab[r["column"]].add(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def apply_label_encoder(rows: DataFrame, vocab: dict[str, list[str]], suffix: str = "_enc") -> DataFrame:
    """Replace each category by its alphabetical code; null and unseen values take 'Unknown'."""
    out = rows
    for c, values in vocab.items():
        codes = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
        unknown = float(values.index("Unknown"))
        out = out.withColumn(f"{c}{suffix}", F.coalesce(codes[F.col(c).cast("string")], F.lit(unknown)))
    return out
