"""Rules for accounts, partial updates, searches, exports and ad-hoc statements, on made-up rows."""

from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.text import substring_join
from cohortlens.operators import drift
from cohortlens.plans.ingest import adhoc_sql, check_select
from conftest import data_dir


def test_search_finds_decomposed_accents(spark):
    people = spark.createDataFrame([(1, "René Dupont"), (2, "Rene\u0301 Roux"), (3, "Ron")], "id int, name string")
    terms = spark.createDataFrame([("rene",), ("réné",)], "term string")
    hits = substring_join(people, ["name"], terms, "term").collect()
    assert sorted((r.id, r.term) for r in hits) == sorted((i, t) for i in (1, 2) for t in ("rene", "réné"))


def test_search_equals_testing_every_text(spark):
    """On made-up names with a common piece, short terms, special letters, nulls and repeated rows."""
    names = ["Anna Strauß", "ANNE Strauss", "Hanna", "Ånn", "Jo", "Joanna Ærø", "", None, "a%b_c", "Hanna"] + \
        [f"Ann {i}" for i in range(40)]
    people = spark.createDataFrame([(i % 45, n, f"C{i % 7}") for i, n in enumerate(names)], "id int, name string, code string")
    terms = spark.createDataFrame([(t,) for t in ("ann", "anna", "o", "JO", "strauss", "auss", "aero", "%b_", "c3", "nn 1",
                                                  "zebra", "hann a", "", None, "ann")], "term string")
    tested = people.join(terms.where("length(term) > 0").distinct(), F.expr(
        "contains(collate(name, 'UNICODE_CI_AI'), collate(term, 'UNICODE_CI_AI')) or "
        "contains(collate(code, 'UNICODE_CI_AI'), collate(term, 'UNICODE_CI_AI'))"), "inner").distinct()
    found = substring_join(people, ["name", "code"], terms, "term")
    assert found.columns == tested.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, tested.collect()))
    assert found.count() == 78


def test_small_p_values_are_kept():
    assert 0 < drift.ks_two_sample_p(0.9, 200, 200) < 1e-17


def share_of_orders_as_far_apart(d, n1, n2):
    """The exact p-value as a fraction: counts the orders of both samples that never reach ``d``."""
    reached = round(d * n1 * n2)
    ways = {0: 1}
    for i in range(n1 + 1):
        row, so_far = {}, 0
        for j in range(n2 + 1):
            so_far = (so_far + ways.get(j, 0)) if abs(i * n2 - j * n1) < reached else 0
            row[j] = so_far
        ways = row
    orders = comb(n1 + n2, n1)
    return float(Fraction(orders - ways[n2], orders))


@pytest.mark.parametrize("n1, n2, d", [(5, 5, 0.4), (7, 12, 0.5), (40, 25, 0.3), (60, 900, 0.2), (100, 400, 0.08),
                                       (30, 1000, 0.6), (150, 150, 0.5), (1, 9, 1.0), (12, 8, 1.0)])
def test_p_value_equals_counting_all_orders(n1, n2, d):
    d = round(d * n1 * n2) / (n1 * n2)
    want = share_of_orders_as_far_apart(d, n1, n2)
    assert drift.ks_two_sample_p(d, n1, n2) == pytest.approx(want, rel=1e-9)
    assert drift.ks_two_sample_p(d, n2, n1) == pytest.approx(want, rel=1e-9)


def test_p_value_settles_as_one_sample_grows():
    """No jump at any size: with 200 against ever more rows the value approaches its limit."""
    values = [drift.ks_two_sample_p(0.14, 200, n) for n in (9_999, 10_001, 1_000_000, 1_000_000_000)]
    assert values[0] == pytest.approx(values[1], rel=0.01)
    assert values[2] == pytest.approx(values[3], rel=0.01)


@pytest.mark.parametrize("statement", [
    "SELECT java_method('java.lang.System', 'lineSeparator')", "SELECT * FROM parquet.`/tmp/x`", "SELECT 1; SELECT 2",
    "DROP TABLE student", "select `reflect`('java.util.UUID', 'randomUUID')", "/* x */ INSERT INTO student SELECT 1",
    "SELECT 1 AS `it's`, java_method('java.lang.System', 'lineSeparator') AS `it's`", "SELECT * FROM text.`README.md`",
    "SELECT (SELECT max(value) FROM text.`README.md`) FROM student", "SELECT * FROM IDENTIFIER('text.`README.md`')",
    "WITH `text, README.md` AS (SELECT 1) SELECT * FROM text.`README.md`", "SELECT * FROM other", "SET x = 1", "",
    "SELECT transform(student_name) USING 'cat' FROM student", "WITH t AS (SELECT try_reflect('a', 'b')) SELECT * FROM t",
    "SELECT filter(array(1), x -> java_method('a', 'b') IS NULL)", "SELECT * FROM range(10)"])
def test_unsafe_statements_are_refused(spark, statement):
    with pytest.raises(ValueError):
        check_select(spark, statement)


@pytest.mark.parametrize("statement", [
    "SELECT supervisor_id AS load FROM supervisor", "SELECT 'drop table x' AS `set`", "select * from Student s where exists "
    "(select 1 from program p where p.program_id = s.program_id) order by 1 limit 3;",
    "WITH T AS (SELECT degree_type, count(*) AS n FROM student GROUP BY ALL HAVING n > 1) SELECT *, rank() OVER w FROM t "
    "WINDOW w AS (ORDER BY n)", "SELECT explode(array(1, 2)) UNION ALL SELECT coalesce(null, 1)",
    "SELECT a.x[0], b FROM (VALUES (array(1), 2)) AS a(x, b)", "SELECT transform(array(1), x -> x + 1), interval 1 day",
    "SELECT s.student_id, e FROM student s LATERAL VIEW explode(array(1, 2)) v AS e",
    "SELECT CASE WHEN student_name LIKE 'A%' THEN 1 ELSE 2 END, CAST(entry_gpa AS string), date '2026-01-01' FROM student"])
def test_select_statements_pass(spark, statement):
    assert check_select(spark, statement) == statement


def test_select_may_hold_a_semicolon(spark):
    got = adhoc_sql(spark, data_dir("sf0.001"), "SELECT ';' AS mark, count(*) AS n FROM ppm_standing -- all; of them").first()
    assert got.mark == ";" and got.n > 0
