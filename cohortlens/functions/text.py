"""Text matching as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDED = "UNICODE_CI_AI"
"""Collation that ignores case and accents, so 'é' matches 'e'."""


def contains_folded(col: Column, term: str) -> Column:
    """Literal substring test ignoring case and accents ('%' and '_' are literal)."""
    return F.collate(col, FOLDED).contains(F.collate(F.lit(term), FOLDED))


def contains_lower(col: Column, term: str) -> Column:
    """Literal substring test after lower-casing both sides (no accent folding)."""
    return F.lower(col).contains(F.lit(term.lower()))


def category_text(col: Column) -> Column:
    """A coded category as text: the integer in decimal, or 'missing' when null."""
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("missing"))


def _plain(col: Column) -> Column:
    """Lower case without combining marks, so that an accent is never cut from its letter, and
    with letters that the collation takes for two written as two."""
    text = F.regexp_replace(F.lower(col), r"\p{M}+", "")
    for one, two in (("ß", "ss"), ("æ", "ae"), ("œ", "oe")):
        text = F.replace(text, F.lit(one), F.lit(two))
    return text


def _same_letters(*texts: DataFrame) -> tuple[str, str]:
    """Characters of the one-column ``texts`` and, at the same places, those that the collation
    takes for equal. Only characters beyond ASCII are listed, each once."""
    found = None
    for df in texts:
        beyond = F.regexp_replace(_plain(F.col(df.columns[0])), r"[\x00-\x7f]+", "")
        chars = df.select(F.explode(F.split(beyond, "")).alias("c")).where(F.length("c") > 0)
        found = chars if found is None else found.unionByName(chars)
    ascii_ = found.sparkSession.range(33, 127).select(F.lower(F.char("id")).alias("c"))
    alike = (found.distinct().unionByName(ascii_).groupBy(F.collate("c", FOLDED).alias("k"))
             .agg(F.min("c").alias("to"), F.collect_set("c").alias("all")).select(F.explode("all").alias("c"), "to"))
    pairs = alike.where(F.col("c") != F.col("to")).collect()  # no more than there are characters
    return "".join(r.c for r in pairs), "".join(r.to for r in pairs)


def _pieces(text: Column, size: Column) -> Column:
    """The distinct pieces of ``size`` characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def substring_pairs(texts: DataFrame, terms: DataFrame, gram: int = 8, spread: int = 16) -> DataFrame:
    """Every distinct pair (_text, _term) of the one-column ``texts`` and ``terms`` where the term
    occurs in the text, ignoring case and accents.

    An index lists the texts under each of their pieces, in the lengths that terms have, up to
    ``gram`` characters. So a term is only compared with texts that hold it, or, if it is longer,
    that piece of it which the fewest texts have. The texts of one piece are dealt over ``spread``
    groups, so a common piece doesn't end up in one task.
    """
    texts = texts.toDF("_text").where("_text is not null").distinct()
    terms = terms.toDF("_term").where(F.length("_term") > 0).distinct()
    beyond, same = _same_letters(texts, terms)

    def folded(name: str) -> Column:
        return F.translate(_plain(F.col(name)), beyond, same) if beyond else _plain(F.col(name))

    wanted = terms.withColumn("_plain", folded("_term")).withColumn("_size", F.least(F.length("_plain"), F.lit(gram)))
    kinds = wanted.groupBy("_size").agg(F.max(F.length("_plain") > gram)).collect()  # at most gram + 1 rows
    none = F.array().cast("array<string>")
    plain = texts.withColumn("_plain", folded("_text"))
    index = plain.select("_text", F.explode(F.array_distinct(F.concat(
        none, *[_pieces(F.col("_plain"), F.lit(r[0])) for r in kinds]))).alias("_piece"))
    looked_up = wanted.where(F.length("_plain") <= gram).select("_term", F.col("_plain").alias("_piece"))
    if any(r[1] for r in kinds):
        common = (plain.select(F.explode(_pieces(F.col("_plain"), F.lit(gram))).alias("_piece"))
                  .groupBy("_piece").agg(F.count(F.lit(1)).alias("_n")))
        long = wanted.where(F.length("_plain") > gram).select("_term", F.explode(_pieces(F.col("_plain"), F.lit(gram))).alias("_piece"))
        looked_up = looked_up.unionByName(long.join(common.hint("merge"), "_piece").groupBy("_term")
                                          .agg(F.min_by("_piece", "_n").alias("_piece")))
    # Spark takes the exploded sides for as small as the tables they come from and would broadcast them.
    return (index.withColumn("_group", F.pmod(F.xxhash64("_text"), F.lit(spread)).cast("int"))
            .join(looked_up.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).hint("merge"),
                  ["_piece", "_group"])
            .where(F.collate("_text", FOLDED).contains(F.collate("_term", FOLDED))).select("_text", "_term"))


def substring_join(rows: DataFrame, text_cols: list[str], terms: DataFrame, term_col: str) -> DataFrame:
    """Every distinct (row, term) pair where the term occurs in one of ``text_cols``, ignoring
    case and accents; all columns of both sides are kept."""
    pairs = substring_pairs(rows.select(F.explode(F.array(*text_cols))), terms.select(term_col))
    return (rows.withColumn("_text", F.explode(F.array_distinct(F.array(*text_cols)))).join(pairs.hint("merge"), "_text")
            .join(terms.withColumn("_term", F.col(term_col)), "_term").drop("_text", "_term").dropDuplicates())
