"""Line runs, near duplicates and fingerprints on texts that the tests make up."""

import hashlib
import random

from pyspark.sql import functions as F

from ridgeline.llm.fingerprints import anchor_steps, document_fingerprints, likeness, matched_share, sketch, syncmers, with_next
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.near_dedup import near_duplicate_classes, parts_apart


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def test_later_copies_of_long_runs_go(spark, docs_of):
    run = "\n".join(" ".join(words(k, 20)) for k in range(3))
    short = " ".join(words(9, 20))
    texts = [f"one\n{run}\nend", f"two\n\n{run}\nother", f"three\n{short}", f"four\n{short}", run, None, ""]
    rows = {r["doc_id"]: r for r in drop_repeated_lines(docs_of(texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[3]["text"] == texts[3]
    assert rows[1]["text"] == "two\n\nother" and rows[1]["lines_removed"] == 3
    assert rows[4]["text"] == "" and rows[5]["text"] is None and rows[6]["text"] == ""
    assert rows[0]["size"] == 1 and len(rows) == len(texts)
    assert drop_repeated_lines(docs_of(texts).limit(0)).count() == 0


def without_later_copies(texts, min_words):
    """Every window of enough words against every earlier one, line by line."""
    lines = [(d, n, line.split()) for d, t in enumerate(texts) for n, line in enumerate(t.split("\n"))]
    gone = set()
    for start in range(len(lines)):
        for stop in range(start + 1, len(lines) + 1):
            window = lines[start:stop]
            if window[-1][0] != window[0][0]:
                break
            if sum(len(w) for *_, w in window) >= min_words:
                said = [w for *_, w in window]
                first = next(
                    k for k in range(start + 1)
                    if [w for *_, w in lines[k : k + len(said)]] == said and lines[k][0] == lines[k + len(said) - 1][0]
                )
                gone |= {p for p in range(start, stop) if first < start and p >= (first + len(said) if lines[first][0] == window[0][0] else 0)}
    kept = [[] for _ in texts]
    for p, (d, _, words_) in enumerate(lines):
        if p not in gone:
            kept[d].append(" ".join(words_))
    return ["\n".join(k) for k in kept]


def test_copies_go_as_in_a_search_of_all_windows(spark, docs_of):
    rng = random.Random(8)
    phrases = [" ".join(words(k, n)) for k, n in enumerate([1, 2, 3, 5, 8, 4])]
    texts = ["\n".join(["ten words " * 5] * 12).replace(" \n", "\n").strip()]
    texts += ["\n".join(rng.choices(phrases, k=rng.randrange(1, 14))) for _ in range(40)]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs_of(texts), min_words=15).collect()}
    assert [rows[i] for i in range(len(texts))] == without_later_copies(texts, 15)
    alone = drop_repeated_lines(docs_of(texts[:1])).first()
    assert alone["text"].count("\n") == 4 and alone["lines_removed"] == 7


def test_classes_join_edited_copies_through_their_original(spark, docs_of):
    base = words(1, 300)
    edited = []
    for k in range(6):
        copy = list(base)
        for at in random.Random(k).sample(range(300), 5):
            copy[at] = "changed"
        edited.append(" ".join(copy))
    half = " ".join(base[:150] + words(2, 150))
    texts = ["two words", *edited, " ".join(base), half, " ".join(words(3, 300)), "Two, words!", None, "", "..."]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs_of(texts)).collect()}
    assert {classes[k] for k in range(1, 8)} == {1}
    assert classes[8] == 8 and classes[9] == 9 and classes[0] == classes[10] == 0
    assert classes[11] == classes[12] == 11 and classes[13] == 13
    small = near_duplicate_classes(docs_of(texts), bucket_rows=3).collect()
    assert {r["doc_id"]: r["class_id"] for r in small} == classes
    assert near_duplicate_classes(docs_of(texts).limit(0)).count() == 0


def test_thousands_of_near_copies_are_one_class(spark, docs_of):
    base, texts = words(4, 200), []
    for k in range(5000):
        copy = list(base)
        for at in random.Random(k).sample(range(200), 2):
            copy[at] = f"changed{k}"
        texts.append(" ".join(copy))
    classes = near_duplicate_classes(docs_of(texts))
    assert classes.count() == 5000 and classes.select("class_id").distinct().count() == 1


def classes_of_all_pairs(texts, least=0.8):
    """Smallest index of each text's class, from the five-word runs of every pair of texts."""
    runs = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= least * len(runs[a] | runs[b]):
                old, new = sorted((classes[a], classes[b]), reverse=True)
                classes = [new if c == old else c for c in classes]
    return classes


def test_classes_match_all_pairs_also_in_crowded_buckets(spark, docs_of):
    rng, passage, texts = random.Random(12), words(20, 120), []
    for k in range(120):  # pages around one passage, every third with an edited copy
        own = passage + words(100 + k, 60)
        texts.append(" ".join(own))
        if k % 3 == 0:
            own[rng.randrange(180)] = "changed"
            texts.append(" ".join(own))
    rng.shuffle(texts)
    expected = classes_of_all_pairs(texts)
    assert len(set(expected)) == 120
    for most in (1000, 20):
        rows = near_duplicate_classes(docs_of(texts), bucket_rows=most).collect()
        assert [c for _, c in sorted((r["doc_id"], r["class_id"]) for r in rows)] == expected


def test_work_on_unlinked_texts_grows_with_their_number(spark):
    def parts(n):
        rng = random.Random(n)
        rows = [(k, b) for k in range(n) for b in range(16) if rng.random() < 0.12]
        large = spark.createDataFrame(rows, "doc_id long, bucket long")
        return parts_apart(large, spark.createDataFrame([], "doc_id long, class_id long"), 200).count()

    assert parts(8000) < 2.5 * parts(4000)


def test_fingerprints_follow_shared_text(spark, docs_of):
    base = words(5, 400)
    texts = [" ".join(base), " ".join(base[:200] + words(6, 200)), " ".join(words(7, 400)), "", "one", None]
    docs = docs_of(texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("s", sketch(syncmers(F.col("text")))), "doc_id", ["s", "text"], 3)
    got = {r["doc_id"]: r for r in rows.withColumn("near", likeness(F.col("s"), F.col("next_s"))).collect()}
    assert [got[i]["next_text"] for i in range(6)] == [t or "" for t in texts[1:] + texts[:1]]
    assert 0.15 < got[0]["near"] < 0.55 and got[1]["near"] < 0.1
    assert got[3]["near"] == 0.0 and len(got[4]["s"]) == 1 and got[5]["s"] == []


def test_anchors_find_a_passage_at_another_place_of_long_texts(spark, docs_of):
    passage = words(30, 300)
    first, second = words(31, 15_000), words(32, 20_000)
    texts = [
        " ".join(first[:700] + passage + first[700:]), " ".join(second[:9000] + passage + second[9000:]),
        " ".join(passage), " ".join(passage[150:] + passage[:150]), "",
    ]
    steps = docs_of(texts).select("doc_id", anchor_steps(syncmers(F.col("text"))).alias("steps"))
    a, b = steps.alias("a"), steps.alias("b")
    share = matched_share(F.col("a.steps"), F.col("b.steps"))
    rows = a.join(b, F.lit(True)).select("a.doc_id", F.col("b.doc_id").alias("other"), share.alias("share")).collect()
    found = {(r["doc_id"], r["other"]): r["share"] for r in rows}
    assert found[2, 0] > 0.97 and found[2, 1] > 0.97 and 0.95 < found[2, 3] < 1
    assert abs(found[0, 1] - 300 / 15_300) < 0.004 and found[2, 4] == 0 and found[4, 2] == 1


def test_fingerprint_table_of_odd_and_no_documents(spark, docs_of, tmp_path):
    texts = [None, "", "one", "same words " * 40, "same words " * 40, "x" * 200_000]
    docs_of(texts).write.parquet(f"{tmp_path}/some/documents.parquet")
    docs_of(texts).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = {r["doc_id"]: r for r in document_fingerprints(spark, f"{tmp_path}/some").collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text) and 0 <= rows[i]["kept_in_place"] <= 1
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"] and rows[3]["near_next"] == 1
    assert document_fingerprints(spark, f"{tmp_path}/none").count() == 0
