"""How studies end over time, how well warnings foresaw it, and who looks after those still studying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date, utc_date, whole_months
from cohortlens.functions.keys import first_outcomes
from cohortlens.ml.sampling import rank_within, seeded_hash

GRADUATED = ("Graduated On-time", "Graduated Delayed")
DROPPED_OUT = "Dropped Out"


def study_outcome_curves(student: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """Shares graduated, dropped out and still studying by months since enrolment, per degree type.

    A product-limit estimate with two ways to end: those still studying at ``as_of`` count for as long
    as they were observed. Windows run over months, never over students.
    """
    graduated, dropped = F.col("final_status").isin(*GRADUATED), F.col("final_status") == DROPPED_OUT
    ended = F.coalesce(graduated | dropped, F.lit(False))
    until = F.when(ended, F.col("actual_end_date")).otherwise(as_date(as_of))
    spells = (student.select("student_id", "degree_type", "enrollment_date")
              .join(first_outcomes(outcomes, "final_status", "actual_end_date"), "student_id", "left")
              .withColumn("until", until).where(F.col("enrollment_date") <= F.col("until"))
              .groupBy("degree_type", whole_months(F.col("enrollment_date"), F.col("until")).alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(graduated).alias("graduated"), F.count_if(dropped).alias("dropped_out")))
    months = spells.groupBy("degree_type").agg(F.explode(F.sequence(F.lit(0), F.max("month"))).alias("month"))
    order = Window.partitionBy("degree_type").orderBy("month")
    left = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (months.join(spells, ["degree_type", "month"], "left").fillna(0, ["n", "graduated", "dropped_out"])
            .withColumn("observed", left)
            .withColumn("studying_share", F.product(1 - (F.col("graduated") + F.col("dropped_out")) / F.col("observed")).over(order))
            .withColumn("before", F.coalesce(F.lag("studying_share").over(order), F.lit(1.0)))
            .select("degree_type", "month", "observed", "graduated", "dropped_out", "studying_share",
                    *[F.sum(F.col(end) / F.col("observed") * F.col("before")).over(order).alias(f"{name}_share")
                      for end, name in (("graduated", "graduated"), ("dropped_out", "dropped"))]))


def warning_backtest(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How each scoring run judged the students who were still studying then, against how they ended.

    Students are counted per run and score first. What is left to sort for the AUC are a run's
    distinct scores, some ten thousand at most.
    """
    run = ["model", "run_date"]
    judged = (predictions.groupBy("model", utc_date(F.col("predicted_at")).alias("run_date"), "student_id")
              .agg(F.max(F.struct("predicted_at", "prediction_id", "risk_label", "risk_score")).alias("p"))
              .select(*run, "student_id", "p.risk_label", "p.risk_score")
              .join(first_outcomes(outcomes, "final_status", "actual_end_date"), "student_id", "left"))
    studying = (F.col("final_status").isNull() | (F.col("final_status") == "Ongoing")
                | F.coalesce(F.col("actual_end_date") > F.col("run_date"), F.lit(False)))
    positive, high = F.coalesce(F.col("final_status") == DROPPED_OUT, F.lit(False)), F.col("risk_label") == "High"
    scores = judged.groupBy(*run, "risk_score").agg(
        F.count_if(studying).alias("students"), F.count_if(studying & positive).alias("dropouts"),
        F.count_if(studying & high).alias("flagged"), F.count_if(studying & high & positive).alias("hits"))
    others = F.col("students") - F.col("dropouts")
    lower = F.coalesce(F.sum(others).over(
        Window.partitionBy(*run).orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = ["students", "dropouts", "flagged", "hits"]
    totals = (scores.withColumn("won", F.col("dropouts") * (lower + others / 2))
              .groupBy(*run).agg(*[F.sum(c).alias(c) for c in counts], F.sum("won").alias("won")))
    ratio = lambda part, whole: F.when(whole > 0, part / whole)
    return totals.select(*run, *counts, ratio(F.col("hits"), F.col("flagged")).alias("precision"),
                         ratio(F.col("hits"), F.col("dropouts")).alias("recall"),
                         ratio(F.col("won"), F.col("dropouts") * others).alias("auc"))


def supervisor_assignment(student: DataFrame, program: DataFrame, supervisor: DataFrame, links: DataFrame,
                          outcomes: DataFrame) -> DataFrame:
    """A main supervisor of their faculty for every ongoing student who has none, loads kept even within the caps.

    Each faculty's supervisors are filled to a common load, found from how many have room at each
    load. The places that makes and the students are then matched by rank. A student gets null
    only if the faculty has no room left.
    """
    over = outcomes.where(F.col("final_status") != "Ongoing").select("student_id")
    waiting = (student.select("student_id", "program_id").join(program.select("program_id", "faculty_id"), "program_id")
               .join(links.select("student_id"), "student_id", "left_anti").join(over, "student_id", "left_anti")
               .select("student_id", "faculty_id"))
    loads = links.groupBy("supervisor_id").agg(F.count_distinct("student_id").alias("load"))
    room = (supervisor.where(F.col("is_active") & F.col("role").isin("Supervisor", "Both"))
            .select("supervisor_id", "faculty_id", F.col("max_students").cast("long").alias("cap"))
            .join(loads, "supervisor_id", "left").fillna(0, ["load"])
            .where(F.col("cap").isNull() | (F.col("cap") > F.col("load"))))
    # How many have room from each load on: one more from its present load, one fewer from its cap.
    steps = (room.select("faculty_id", F.explode(F.array(
                F.struct((F.col("load") + 1).alias("level"), F.lit(1).alias("more")),
                F.struct((F.col("cap") + 1).alias("level"), F.lit(-1).alias("more")))).alias("s"))
             .where("s.level is not null").groupBy("faculty_id", "s.level").agg(F.sum("s.more").alias("more")))
    order = Window.partitionBy("faculty_id").orderBy("level")
    places = (steps.withColumn("open", F.sum("more").over(order))
              .withColumn("filled", F.col("open") * (F.lead("level").over(order) - F.col("level")))
              .withColumn("before", F.coalesce(F.sum("filled").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    wanted = waiting.groupBy("faculty_id").agg(F.count(F.lit(1)).alias("wanted"))
    # The last level that is needed, and how many of its places.
    rest = F.col("wanted") - F.col("before")
    rounds = F.ceil(rest / F.col("open"))
    common = (places.join(wanted, "faculty_id").where((rest > 0) & (F.col("open") > 0))
              .withColumn("rounds", F.when(F.col("filled").isNull() | (rest <= F.col("filled")), rounds))
              .groupBy("faculty_id").agg(F.min_by(F.struct(
                  (F.col("level") + F.col("rounds") - 1).alias("level"),
                  (rest - (F.col("rounds") - 1) * F.col("open")).alias("last")), F.when(F.col("rounds").isNotNull(), F.col("level"))).alias("c"))
              .select("faculty_id", "c.level", "c.last"))
    open_at_last = (F.col("load") < F.col("level")) & (F.col("cap").isNull() | (F.col("cap") >= F.col("level")))
    # Without a last level the faculty's room is used up.
    filled = room.join(F.broadcast(common), "faculty_id").withColumn("at_last", F.coalesce(open_at_last, F.lit(False)))
    ranked = rank_within(filled, ["faculty_id", "at_last"], seeded_hash(1, F.col("supervisor_id")), F.col("supervisor_id"), "nth")
    given = F.when(F.col("level").isNull(), F.col("cap") - F.col("load")).otherwise(
        F.greatest(F.least(F.col("cap"), F.col("level") - 1) - F.col("load"), F.lit(0))
        + F.when(F.col("at_last") & (F.col("nth") <= F.col("last")), 1).otherwise(0))
    slots = (ranked.withColumn("given", given).where("given > 0")
             .select("faculty_id", "supervisor_id", F.explode(F.sequence(F.lit(1), F.col("given"))).alias("place")))
    places = rank_within(slots, ["faculty_id"], seeded_hash(2, F.col("supervisor_id"), F.col("place")),
                         F.struct("supervisor_id", "place"), "nth").select("faculty_id", "nth", "supervisor_id")
    students = rank_within(waiting, ["faculty_id"], seeded_hash(3, F.col("student_id")), F.col("student_id"), "nth")
    return students.join(places, ["faculty_id", "nth"], "left").select("student_id", "faculty_id", "supervisor_id")
