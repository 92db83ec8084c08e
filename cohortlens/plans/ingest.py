"""Jobs loading registry extracts and answering ad-hoc read-only SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_AS_OF
from cohortlens.operators import derive, ingest
from cohortlens.plans import views
from cohortlens.session import run_folder
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Tables


def roster_ingest(spark: SparkSession, first: DataFrame, second: DataFrame, program: DataFrame,
                  supervisor: DataFrame | None = None, as_of: str = DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Merge two roster extracts, normalise them and unpivot milestone dates.

    Writes students, milestones, default Main supervisor links (when the
    supervisor table is given) and rejects into a run folder, and returns the
    milestone rows with each student's ID number.
    """
    merged, rejects = ingest.merge_extracts(first, second)
    students = ingest.normalise_roster(merged, program)
    out = out_dir or run_folder(spark, "roster_ingest")
    students.write.parquet(f"{out}/student")
    rejects.write.parquet(f"{out}/rejects")
    landed = spark.read.parquet(f"{out}/student")
    ingest.unpivot_milestones(landed, as_of).write.parquet(f"{out}/student_milestone")
    if supervisor is not None:
        ingest.default_main_links(landed, program, supervisor, as_of).write.parquet(f"{out}/student_supervisor")
    return spark.read.parquet(f"{out}/student_milestone")


#: Steps of a parsed statement that only read, combine and shape rows. All others are refused.
READING_STEPS = {
    "Project", "Filter", "Aggregate", "Join", "LateralJoin", "SubqueryAlias", "Sort", "GlobalLimit", "LocalLimit", "Offset",
    "Distinct", "Union", "Except", "Intersect", "UnresolvedWith", "WithWindowDefinition", "OneRowRelation", "LocalRelation",
    "Pivot", "Unpivot", "Generate", "UnresolvedRelation", "UnresolvedHaving", "UnresolvedInlineTable",
    "UnresolvedSubqueryColumnAliases", "UnresolvedAttribute", "UnresolvedStar", "UnresolvedAlias", "UnresolvedFunction",
    "UnresolvedExtractValue", "UnresolvedOrdinal", "UnresolvedGenerator", "MultiAlias"}
#: Groups of built-in functions that depend on their arguments only. Those that run code or look outside are in none.
FUNCTION_GROUPS = {f"{g}_funcs" for g in (
    "agg", "array", "bitwise", "collection", "conditional", "conversion", "csv", "datetime", "generator", "hash", "json",
    "lambda", "map", "math", "predicate", "string", "struct", "url", "window")}
VIEWS = ("ppm_standing", "clustering_features")


def _parts(tree) -> Iterator[dict]:
    """Every step and expression of a parsed statement, subqueries included."""
    if isinstance(tree, dict):
        yield tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for part in tree:
            yield from _parts(part)


def check_select(spark: SparkSession, statement: str) -> str:
    """The statement if it is a single SELECT over the record tables and their views; otherwise a ValueError.

    Spark's own parser reads it, so quotes, comments and names mean here what they will mean when it runs.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    except ParseException as error:
        raise ValueError("only a single SELECT statement is allowed") from error
    parts = list(_parts(json.loads(plan.toJSON())))
    named = {part["_1"] for part in parts if part.get("product-class") == "scala.Tuple3" and isinstance(part.get("_1"), str)}
    tables = {f"[{name}]" for name in {*SCHEMAS, *VIEWS, *map(str.lower, filter(re.compile(r"\w+").fullmatch, named))}}
    jvm = spark.sparkContext._jvm.org.apache.spark.sql.catalyst
    for part in parts:
        package, _, name = part.get("class", "").rpartition(".")
        if package and ".catalyst.expressions" not in package and name not in READING_STEPS:
            raise ValueError(f"only SELECT statements that read the record tables are allowed, not {name}")
        if name == "UnresolvedRelation" and part["multipartIdentifier"].lower() not in tables:
            raise ValueError(f"not a record table: {part['multipartIdentifier'][1:-1]}")
        if name in ("UnresolvedFunction", "UnresolvedGenerator"):
            called = (part["nameParts"][1:-1] if "nameParts" in part else part["name"]["funcName"]).lower()
            known = jvm.analysis.FunctionRegistry.builtin().lookupFunction(jvm.FunctionIdentifier(called))
            if known.isEmpty() or known.get().getGroup() not in FUNCTION_GROUPS:
                raise ValueError(f"not an allowed function: {called}")
    return statement


DEFAULT_STATEMENT = ("SELECT p.faculty_description, s.degree_type, count(*) AS students "
                     "FROM student s JOIN program p ON s.program_id = p.program_id "
                     "GROUP BY p.faculty_description, s.degree_type")


def adhoc_sql(spark: SparkSession, tables_dir: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run a user's read-only SELECT over every record table, registered as views under
    their own names, and over ppm_standing and clustering_features; anything other than one
    SELECT is refused."""
    check_select(spark, statement)
    t = Tables(spark, tables_dir)
    for name in SCHEMAS:
        getattr(t, name).createOrReplaceTempView(name)
    derive.ppm_standing(t.ppm_record).createOrReplaceTempView("ppm_standing")
    views.clustering_features(spark, tables_dir).createOrReplaceTempView("clustering_features")
    return spark.sql(statement)
