"""Declared schemas of the record tables, as the records system exports them."""

from pyspark.sql import types as T

_L, _I, _S, _D, _B, _TS, _DB = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                                T.BooleanType(), T.TimestampType(), T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROGRAM = _struct(("program_id", _L), ("program_short_desc", _S), ("program_description", _S),
                  ("faculty_id", _L), ("faculty_description", _S))

STUDENT = _struct(
    ("student_id", _L), ("student_id_number", _S), ("student_name", _S), ("email", _S),
    ("campus_id", _L), ("campus_code", _S), ("admit_term", _I), ("admit_term_begin_date", _D),
    ("expected_grad_term", _I), ("program_status", _S), ("gender", _S), ("date_of_birth", _D),
    ("country_id", _L), ("marital_status", _S), ("num_children", _I),
    ("youngest_child_age", T.DecimalType(3, 1)), ("program_id", _L), ("degree_type", _S),
    ("discipline_id", _L), ("enrollment_date", _D), ("entry_gpa", T.DecimalType(4, 2)),
    ("is_cross_discipline", _B), ("study_method", _S), ("funding_id", _L),
    ("has_external_work", _B), ("weekly_work_hours", T.DecimalType(4, 1)),
    ("in_research_group", _B), ("family_support", _I))

STUDENT_MILESTONE = _struct(
    ("id", _L), ("student_id", _L), ("milestone_id", _L), ("earliest_start_date", _D),
    ("expected_date", _D), ("actual_date", _D), ("status", _S), ("remarks", _S))

PPM_RECORD = _struct(
    ("ppm_id", _L), ("student_id", _L), ("ppm_year", _I), ("ppm_cycle", _I), ("result", _S),
    ("verify_status", _S), ("verify_date", _D), ("verified_by_id", _S), ("verified_by_name", _S),
    ("remarks", _S))

GRADUATION_OUTCOME = _struct(
    ("outcome_id", _L), ("student_id", _L), ("expected_end_date", _D), ("actual_end_date", _D),
    ("is_delayed", _B), ("final_status", _S))

SUPERVISOR = _struct(
    ("supervisor_id", _L), ("staff_id", _S), ("name", _S), ("email", _S), ("faculty_id", _L),
    ("role", _S), ("is_active", _B), ("created_at", _TS), ("max_students", _I))

STUDENT_SUPERVISOR = _struct(
    ("id", _L), ("student_id", _L), ("supervisor_id", _L), ("role", _S), ("assigned_date", _D))

EMAIL_LOG = _struct(
    ("log_id", _L), ("student_id", _L), ("recipient_type", _S), ("recipient_email", _S),
    ("subject", _S), ("body", _S), ("trigger_type", _S), ("urgency_level", _S),
    ("milestone_id", _L), ("sent_at", _TS))

CHAT_HISTORY = _struct(
    ("chat_id", _L), ("supervisor_id", _L), ("session_id", _S), ("message", _S), ("role", _S),
    ("created_at", _TS))

STUDENT_PUBLICATION = _struct(
    ("publication_id", _L), ("student_id", _L), ("title", _S), ("venue", _S), ("status", _S),
    ("submitted_date", _D))

STUDENT_RISK_PREDICTION = _struct(
    ("prediction_id", _L), ("student_id", _L), ("risk_score", T.DecimalType(5, 2)),
    ("risk_label", _S), ("cluster_id", _I), ("key_risk_factors", T.ArrayType(_S)),
    ("predicted_at", _TS), ("model", _S), ("stage", _I))

DROPOUT_TRAINING = _struct(
    ("record_id", _L), ("marital_status", _I), ("application_mode", _I),
    ("application_order", _I), ("course", _I), ("daytime_evening_attendance", _I),
    ("previous_qualification", _I), ("previous_qualification_grade", _DB), ("nacionality", _I),
    ("mothers_qualification", _I), ("fathers_qualification", _I), ("mothers_occupation", _I),
    ("fathers_occupation", _I), ("admission_grade", _DB), ("displaced", _I),
    ("educational_special_needs", _I), ("debtor", _I), ("tuition_fees_up_to_date", _I),
    ("gender", _I), ("scholarship_holder", _I), ("age_at_enrollment", _I), ("international", _I),
    ("curricular_units_1st_sem_enrolled", _I), ("curricular_units_1st_sem_approved", _I),
    ("curricular_units_1st_sem_grade", _DB), ("curricular_units_2nd_sem_approved", _I),
    ("unemployment_rate", _DB), ("inflation_rate", _DB), ("gdp", _DB), ("target", _S))

SCHEMAS = {
    "program": PROGRAM, "student": STUDENT, "student_milestone": STUDENT_MILESTONE,
    "ppm_record": PPM_RECORD, "graduation_outcome": GRADUATION_OUTCOME, "supervisor": SUPERVISOR,
    "student_supervisor": STUDENT_SUPERVISOR, "email_log": EMAIL_LOG, "chat_history": CHAT_HISTORY,
    "student_publication": STUDENT_PUBLICATION, "student_risk_prediction": STUDENT_RISK_PREDICTION,
    "dropout_training": DROPOUT_TRAINING,
}
