"""Collocations against plain counting on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from cohortlens.llm import phrases


def expected(rows, least, most):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: f for p, f in counts.items() if len(p) > 2 and f >= least}
    inside = {(p[0], *p[i:j]) for p, f in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and f >= counts[(p[0], *p[i:j])]}
    best = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            score, _, l, r = min((1000 * a * total[lang] // (x * y), k, x, y) for k in range(1, len(words))
                                 for x, y in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            phrase = " ".join(words)
            best[lang].append((-score, -a, phrase.encode(), phrase, l, r))
    return [(lang, rank, phrase, -a, l, r, total[lang], -score) for lang, found in best.items()
            for rank, (score, a, _, phrase, l, r) in enumerate(sorted(found)[:most], 1)]


def texts():
    draw = random.Random(4)
    words = ["The", "the", "of", "a", "é", "Zürich", "new", "york", "city", "in", "x-y", "日本", "\x1c", "😀"]
    line = "to be or not to be that is the question whether it is nobler in the mind to suffer the slings and arrows"
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " new york city "]) for _ in range(draw.randint(0, 200))))
        for _ in range(120)]
    rows += [("en", f"{' '.join(draw.choices(words, k=k))} {line}") for k in range(40)] + [("en", line)] * 20
    return rows + [(None, None), ("en", ""), ("fr", " \t\n.,"), ("en", "one two " * 30_000), ("xx", "aa " * 70)]


def test_same_as_plain_counting(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], "lang string, text string, n int, phrase string")
    for least, most in ((20, 2000), (60, 3)):
        out = [tuple(r) for r in phrases.collocations(docs.repartition(7), least, most).collect()]
        assert sorted(out) == sorted(expected(rows, least, most))


def test_rare_phrases_are_not_sent_as_text(spark, monkeypatch):
    sent = spark.sparkContext.accumulator(0)
    count = phrases._count_phrases

    def watched(*given):
        def run(batches):
            for out in count(*given)(batches):
                sent.add(out.num_rows)
                yield out
        return run

    monkeypatch.setattr(phrases, "_count_phrases", watched)
    # Made up for the test: all words are frequent, and of their pairs only one.
    draw = random.Random(5)
    rows = [("en", " ".join(f"w{draw.randrange(400)}" for _ in range(300)) + ". new york") for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    found, totals = phrases.phrase_counts(docs, 30)
    assert [tuple(r) for r in found.where("words > 1").collect()] == [("en", "new york", 2, 100)]
    assert [tuple(r) for r in totals.collect()] == [("en", 30_200)]
    assert sent.value <= 402 * spark.sparkContext.defaultParallelism + 100


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
