"""Text operators on small made-up rows, against brute-force versions of the same rules."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import (exact_dedup, language_model, mixing, near_duplicates, pieces, pseudonyms, quality,
                            repeated_spans, token_files, vector_search, words)

LINE = " ".join(f"passage{i}" for i in range(60))
LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(30_000))
TEXTS = [  # made-up rows: copies, near copies, shared passages, empty, null, very long, accents
    None, "", "  \t\n", "One two", "one TWO", "one two three four five six", "one two  three four five six",
    LONG, LONG + " end", LONG.upper(), f"Before {LINE} after", f"Other {LINE}", LINE * 2, "ab" * 300, "É é",
    "é é", " ".join(f"n{i}" for i in range(40)), " ".join(f"n{i}" for i in range(42)), "one two", "x" * 99, "x" * 100,
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "extra") for i, t in enumerate(TEXTS)]
    rows += [(3, "One two", "s0", 3, "extra"), (None, "one two", "s1", 1, "extra")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, row int, n string").repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs):
    rows = exact_dedup.duplicate_groups(docs).collect()
    texts = [(r.doc_id, lower(r.text)) for r in docs.collect()]
    size = Counter(t for _, t in texts)
    keep = {t: max((d for d, x in texts if x == t and d is not None), default=None) for t in size}
    want = Counter((d, keep[t], size[t], sha256(t.encode()).hexdigest()) for d, t in texts)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(size)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(size)


def test_only_texts_with_copies_are_sent(spark, monkeypatch):
    sent, possible = [], exact_dedup._possible
    monkeypatch.setattr(exact_dedup, "_possible", lambda *given: sent.append(possible(*given)) or sent[-1])
    texts = [f"text {i}" for i in range(500)] + ["TEXT 7", "text 7", None, "", None]
    docs = spark.createDataFrame([(i % 490, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sizes = [r.group_size for r in exact_dedup.duplicate_groups(docs).collect()]
    assert sorted(sizes) == [1] * 499 + [3] * 6
    assert sorted(r.text for r in sent[0].collect() if r.text.lower() == "text 7") == ["TEXT 7", "text 7", "text 7"]
    assert sent[0].count() < 10


def test_fingerprints_combine():
    data = np.frombuffer(LONG.encode(), np.uint8)
    whole = exact_dedup.fingerprints(data, np.array([0, len(data)]))[0]
    parts = exact_dedup.fingerprints(data, np.array([0, 1000, len(data)]))
    for k, base in enumerate(exact_dedup.BASES):
        assert exact_dedup.combine(int(parts[0, k]), int(parts[1, k]), len(data) - 1000, base) == whole[k]


def shingles(text):
    w = lower(text).encode().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    nodes = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(nodes)))
    for i, (_, a) in enumerate(nodes):
        for j, (_, b) in enumerate(nodes[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    first = {g: min((nodes[i][0] for i in range(len(nodes)) if group[i] == g and nodes[i][0] is not None), default=None)
             for g in set(group)}
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == Counter(
        (d, len(s), first[group[i]] if s else d) for i, (d, s) in enumerate(nodes))
    assert sum(r.kept for r in rows) == len(first)


def test_mix(docs):
    rows = mixing.mix(docs).collect()
    assert all(r.taken <= 2 * r["size"] for r in rows) and len(rows) == docs.count()
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(sum(taken) == int(target) for (_, target), taken in by_source.items())
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=5)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))


@pytest.mark.parametrize("run", [
    exact_dedup.drop_duplicates, near_duplicates.drop_near_duplicates, mixing.mixed_documents, repeated_spans.remove_repeats])
def test_rows_keep_their_number_when_files_are_split_otherwise(spark, docs, run):
    want = sorted(map(str, run(docs).collect()))
    later = run(docs)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert docs.select("*").rdd.getNumPartitions() == 1
        assert sorted(map(str, later.collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 100)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Null counts as the fourth source and weighs 5; it and "a" reach twice their size.
    assert got == {"a": 20, None: 200, "b": pytest.approx(2945 * 2 / 3), "c": pytest.approx(2945 / 3)}


def test_token_files(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = docs.where("doc_id is not null")
    token_files.write_token_files(known, str(tmp_path / "ids"), file)
    rows = sorted(token_files.document_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = sorted((r.doc_id, r.text or "") for r in known.collect())
    assert [r.doc_id for r in rows] == [d for d, _ in texts]
    for row, (_, text) in zip(rows, texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's <|endoftext|> X", "ΑΣ ΑΣ. é a\x1cb", "", "a<|ENDOFTEXT|>b 'll' 12ab", "don't  DON'T", "<|"]
    tokens, counts = token_files.encode_texts(tokenizer, pa.array(texts))
    assert tokens.tolist() == [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 1]]
    assert len(counts) == len(texts)


def test_each_part_of_words_is_encoded_once():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = token_files.WordEncoder(tokenizer)
    words = ["word,", "(word)", "word's", "größe,", "größe", "e\u0301a", "\U0001f600word", "a\0b", "\0", "x\u200by", "12a", "漢字。"]
    for _ in range(2):
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode(words)] == [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert {"word", "größe", ","} < encode.of_part.keys() and not {"word,", "größe,"} & encode.of_part.keys()


def test_remembered_words_stay_right_when_some_are_forgotten(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = token_files.WordEncoder(tokenizer)
    asked = []
    monkeypatch.setattr(token_files.WordEncoder, "__call__", lambda self, words, call=token_files.WordEncoder.__call__:
                        asked.extend(words) or call(self, words))

    def check(*texts):
        tokens, counts = token_files.encode_texts(tokenizer, pa.array(texts), encode=encode)
        want = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
        assert (tokens.tolist(), counts.tolist()) == (sum(want, []), list(map(len, want)))

    check("One word, ΟΔΟΣ", "", "one more")
    check("more ΟΔΟΣ", "new word,")
    assert sorted(asked) == sorted(["", "one", "word,", "ΟΔΟΣ", "more", "new"])
    monkeypatch.setattr(token_files, "REMEMBERED", 1)
    check("new word,", "other", "")
    assert asked[-4:] == ["new", "word,", "other", ""]


def test_wavelet_matrix():
    values = np.random.default_rng(0).integers(0, 300, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix(len(values), 9, token_files.WaveletMatrix.pack(values, 9))
    assert (matrix.values() == values).all()
    for i in range(0, 300, 13):
        assert matrix.access(i) == values[i]
        assert matrix.count(i, 100, 2501) == (values[100:2501] == i).sum()
        assert matrix.find(i, 2) == np.flatnonzero(values == i)[2]
    with pytest.raises(IndexError):
        matrix.find(0, 3000)


def test_repeated_passages(docs):
    got = Counter(tuple(r) for r in repeated_spans.remove_repeats(docs.where("length(text) < 5000 or text is null")).collect())
    seen, want = set(), Counter()
    for doc_id, text in sorted(((r.doc_id, r.text or "") for r in docs.collect() if len(r.text or "") < 5000),
                               key=lambda x: (x[0] is not None, x[0] or 0)):
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[(doc_id, len(data), sum(gone), spans, sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())] += 1
    assert got == want


def test_search_for_repeats_is_stored_before_texts_are_cut(docs):
    plan = repeated_spans.remove_repeats(docs.limit(20))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_vector_search(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(0, 0.2, 8)]) for i in range(130)]
    rows += [(130, rows[3][1]), (131, None), (132, [0.1, None]), (133, [float("nan")]), (134, [float("inf")]), (None, [0.1])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    got = vector_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows[:131]}
    want = [(q, rank + 1, i, int(whole[q] @ whole[i])) for q in (0, 50, 100) for rank, i in enumerate(
        sorted(set(whole) - {q}, key=lambda i: (-(whole[q] @ whole[i]), i))[:5])]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("spread", [0, 1, 40])
def test_best_of_tile_is_exact_without_listing_all_pairs(spread, monkeypatch):
    draw = np.random.default_rng(7)
    rows = draw.integers(-spread, spread + 1, (300, 20)).astype(float)
    ids = draw.permutation(np.repeat(np.arange(150), 2))  # repeated ids, and many equal vectors or scores
    sorted_pairs, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_pairs.append(len(keys[0])) or sort(keys))
    for size in (300, 4, 1):
        q, r, score = vector_search.best_of_tile(rows[:60], ids[:60], rows[:size], ids[:size], 5)
        want = []
        for i in range(60):
            others = [j for j in np.argsort(ids[:size], kind="stable") if ids[j] != ids[i]]
            want += [(i, j, rows[i] @ rows[j]) for j in sorted(others, key=lambda j: -(rows[i] @ rows[j]))[:5]]
        assert list(zip(q, r, score)) == want
    if spread == 40:
        assert sorted_pairs[0] < 60 * 10


def test_language_model_is_normalised():
    cells = np.array([5, 130, 200, 128**2 + 7])
    table = language_model.train(cells, np.array([4, 3, 9, 1]), steps=20).reshape(-1, language_model.CLASSES)
    assert (10.0 ** table.astype(float)).sum(1) == pytest.approx(1, abs=1e-4)


def test_language_model_counts(docs):
    from pyspark.sql import functions as F

    rows = language_model.score_texts(docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)))).collect()
    tokens = [(r.doc_id, lower(r.text).encode().split() + [None]) for r in docs.collect()]
    seen = Counter(w for d, t in tokens if d is None or d % 3 != 1 for w in t)
    n, v = sum(seen.values()), len(seen)
    want = sorted((str(d), len(t), sum(seen[w] > 0 for w in t), n,
                   round(sum(np.log10((seen[w] + 1) / (n + v + 1)) for w in t), 4)) for d, t in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_quality_grades(spark):
    draw = np.random.default_rng(2)
    common = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(600):  # invented texts: rude ones hold a marked word, poor ones odd endings
        text = list(draw.choice(common, 40))
        grade = i % 3
        text = text[:39] + ["rudeword"] if grade == 0 and i % 2 else [t + "%%" for t in text] if grade < 2 else text
        rows.append((i, " ".join(text), 0 if "rudeword" in text else min(grade + 1, 1) if grade < 2 else 2))
    table = spark.createDataFrame(rows + [(600, None, None), (601, "", None)], "doc_id bigint, text string, grade int")
    model = quality.fit_quality_model(table, table.where("doc_id % 4 > 0").select("doc_id", "grade"))
    out = quality.grade_texts(table, model).collect()
    held = [r for r in out if r.doc_id % 4 == 0 and r.grade is not None]
    assert np.mean([(r.at_least_2 >= 0.5) == (r.grade == 2) for r in held]) > 0.9
    assert len(out) == 602 and all(r.at_least_1 >= r.at_least_2 for r in out)
    assert quality.grade_texts(table, quality.fit_quality_model(table, table.where("false").select("doc_id", "grade"))).count() == 602
    flags = table.selectExpr("doc_id", "int(grade = 2) quality", "int(grade = 0) toxic").where("doc_id % 4 > 0")
    good = quality.good_documents(table, flags)
    assert good.columns == table.columns
    assert {r.doc_id for r in good.collect()} == {r.doc_id for r in out if r.at_least_2 >= 0.5}


def test_pseudonyms(spark):
    # Made-up numbers and names; the first card number and the first date are valid, the second ones are not.
    texts = ["Pay 4111 1111 1111 1111 or 4111111111111112.", "Born 1984-02-29, not 1985-02-29; 24.12.1999.",
             "Call +1 (212) 555-0199 from 10.0.0.255 or 10.0.0.256", "mail Jo.Doe@example.org!", None, "", "no data 12"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts)], "doc_id bigint, text string, _x int")
    got = [r for r in pseudonyms.pseudonymise(rows, "k").orderBy("doc_id").collect()]
    assert [r.n_replaced for r in got[:7]] == [1, 2, 2, 1, 0, 0, 0]
    assert [r.text for r in got[:7]] == [r.text for r in got[7:]]
    assert [r.text for r in got[4:7]] == texts[4:]
    card = re.fullmatch(r"Pay (\d{4} \d{4} \d{4} \d{4}) or 4111111111111112\.", got[0].text)[1]
    assert card != "4111 1111 1111 1111"
    assert re.fullmatch(r"Born \d{4}-\d\d-\d\d, not 1985-02-29; \d\d\.\d\d\.\d{4}\.", got[1].text)
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+ or 10\.0\.0\.256", got[2].text)


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F

    out = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "x").alias("p"))
    assert out.distinct().count() == 1000 and out.where("length(p) <> 3").count() == 0


def test_pieces(docs):
    vocabulary = pieces.load_pieces()
    rows = pieces.encode_pieces(docs, vocabulary).collect()
    assert len(rows) == docs.count() and all(r.restored for r in rows)
    for text in ("", " a  b\n\nc ", "日本 \x00 🙂é", "the" * 50):
        assert vocabulary.decode(vocabulary.encode(text)) == text
    small = pieces.PieceVocabulary({"a": (0, -1.0), "ab": (1, -1.5), "b": (2, -1.0), "bc": (3, -0.2), "▁": (4, -0.1)}, list(range(10, 266)))
    assert small.encode("abc") == [4, 0, 3]  # a + bc beats ab + the byte of c


@pytest.mark.parametrize("run", [
    exact_dedup.duplicate_groups, near_duplicates.near_duplicate_groups, mixing.mix, repeated_spans.remove_repeats,
    lambda d: language_model.score_texts(d.selectExpr("doc_id", "text", "false held_out")), lambda d: pseudonyms.pseudonymise(d, "k")])
def test_empty_table(docs, run):
    assert run(docs.where("doc_id < 0")).count() == 0


def test_word_hashes_do_not_depend_on_blocks():
    texts = pa.array(["a bb", None, "bb  A", LONG, "bb"])
    hashes, first = words.hashed_words(texts)
    assert first.tolist()[:5] == [0, 2, 2, 4, 30_004]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[-1]
