"""Training-data jobs against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesframe.llm import (
    chat,
    decontaminate,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    token_counts,
    token_output,
)

DOCS = "doc_id bigint, text string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: white space only, control strings, other scripts, no words at all.
ODD = [None, "", " ", "a", "\n\n", "a   b \n c  ", "<|endoftext|> x <|endoftext|>", "Жук 你好", "9 9 9", "!?"]


def made_up_texts(n: int = 60) -> list[str | None]:
    """Odd texts, random ones, copies, near copies and one very long text."""
    rng = random.Random(3)
    names = [a + b for a in "ba ce di fo gu ha".split() for b in "lim ron tas vek zor".split()]
    texts = [" ".join(rng.choices(names, k=rng.randint(30, 90))) for _ in range(n)]
    near = [re.sub(r"^\S+", "other", texts[0]) + f" end{i}" for i in range(12)]
    return [*ODD, *texts, texts[1], texts[1], *near, " ".join(rng.choices(names, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_all_pairs(docs, empty, monkeypatch):
    sets = {}
    for r in docs.collect():
        w = words(r["text"])
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    for rows in (2_000, 3):
        monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", rows)
        found = near_duplicates.near_duplicates(docs).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_benchmark_text_is_found_and_cut(spark, docs, empty):
    texts = made_up_texts()
    items = [(1, " ".join(texts[12].split()[3:18]).upper()), (2, "9 9"), (3, None), (4, "not in any text")]
    phrases = decontaminate.benchmark_phrases(spark.createDataFrame(items, "item_id bigint, text string"))
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, phrases).collect()}
    assert found[12]["n_hit"] == 15 and found[12]["item_ids"] == ["1"]
    assert found[8]["n_hit"] == 3 and found[8]["item_ids"] == ["2"]
    assert {i for i, r in found.items() if r["n_hit"]} == {8, 12}
    clean = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_text(docs, phrases).collect()}
    assert clean[12].split() == texts[12].split()[:3] + texts[12].split()[18:]
    assert {i: t for i, t in clean.items() if i not in (8, 12)} == {i: t for i, t in enumerate(texts) if i not in (8, 12)}
    nothing = decontaminate.benchmark_phrases(empty.select(F.col("doc_id").alias("item_id"), "text"))
    assert decontaminate.find_benchmark_text(docs, nothing).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("slice_words", [2_000_000, 8])
def test_benchmark_hits_equal_a_plain_search(spark, docs, monkeypatch, slice_words):
    monkeypatch.setattr(decontaminate, "SLICE_WORDS", slice_words)
    texts = made_up_texts()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    # Items that overlap in the text, one of two words, a repeated one and odd ones.
    pieces = [texts[12].split()[a : a + 14] for a in (0, 6, 12)] + [texts[12].split()[6:20]]
    items = [*(" ".join(x) for x in pieces), "Жук, 你好!", None, "", "b"]
    benchmark = decontaminate.benchmark_phrases(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    clean = {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmark_text(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, met = split(text), set(), set()
        for item, phrase in ((k, split(t)) for k, t in enumerate(items)):
            width = min(10, len(phrase))
            windows = {tuple(phrase[a : a + width]) for a in range(len(phrase) - width + 1)} if width else set()
            for at in range(len(w) - width + 1):
                if tuple(w[at : at + width]) in windows:
                    hit |= set(range(at, at + width))
                    met.add(str(item))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(w), len(hit), sorted(met))
        assert split(clean[i]) == [x for k, x in enumerate(w) if k not in hit]


def test_token_ids_survive_the_round_trip(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_output.token_blocks(docs, path).write.parquet(str(tmp_path / "ids"))
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in sorted(token_output.read_token_ids(spark, str(tmp_path / "ids")).collect()):
        ids = [*tokenizer.encode(made_up_texts()[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(ids), ids)
        start += len(ids)
    token_output.token_blocks(empty, path).write.parquet(str(tmp_path / "none"))
    assert token_output.read_token_ids(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_the_targets(docs, empty):
    sized = docs.where("doc_id < 82").select("doc_id", "source", mixing.word_count().alias("size"))
    rows = mixing.mix_sources(sized, "number % 3 + 1").collect()
    assert sorted(rows) == sorted(mixing.mix_sources(sized, "number % 3 + 1").collect())
    assert all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in rows)
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in enumerate(made_up_texts()[:82])}
    targets, taken = {}, Counter()
    for r in rows:
        targets[r["source_size"]] = r["target"]
        taken[r["source_size"]] += r["taken"]
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in rows))
    assert all(abs(taken[k] - t) <= 0.03 * t for k, t in targets.items())
    assert mixing.mix_sources(empty.select("doc_id", "source", F.lit(1).alias("size")), "1").count() == 0


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(5)
    pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(40)}
    counter = token_counts.PieceCounter(pieces)
    for _ in range(500):
        word = bytes(rng.choices(b"abcd", k=rng.randint(0, 12)))
        n = at = 0
        while at < len(word):
            at += next((k for k in range(5, 1, -1) if len(word[at : at + k]) == k and word[at : at + k] in pieces), 1)
            n += 1
        assert counter.count(word) == n


def test_repeated_passages_go_and_first_copies_stay(spark):
    passage = "\n".join(" ".join(f"w{i}x{k}" for k in range(20)) for i in range(3))
    rows = [(1, "top\n" + passage + "\nend"), (2, "head\n\n" + passage), (3, "short line"), (4, "short line"), (5, None), (6, "")]
    cut = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut[1]["text"] == rows[0][1] and cut[2]["text"] == "head\n" and cut[2]["lines_dropped"] == 3
    assert [cut[i]["text"] for i in (3, 4, 5, 6)] == [r[1] for r in rows[2:]]


def test_words_of_a_text_are_found_once(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60))), (2, "too short")], "doc_id long, text string")
    prints = repeated_lines._fingerprints(docs, 50)
    assert prints._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert {r["doc_id"]: len(r["gram"]) > 0 for r in prints.collect()} == {1: True, 2: False}


def test_every_window_keeps_a_fingerprint(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(size)}" for _ in range(400)) for size in (1, 5, 10**6, 10**6, 10**6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeated_lines._fingerprints(docs, 50).collect():
        # 19 words a fingerprint: the last one begins at 381.
        at = [-1, *sorted(row["at"]), 382]
        assert len(set(row["at"])) == len(row["at"]) and max(b - a for a, b in zip(at, at[1:])) <= 32


def test_a_single_passage_has_one_fingerprint(spark):
    docs = spark.createDataFrame([(n, " ".join(f"w{i}" for i in range(n))) for n in (49, 50)], "doc_id long, text string")
    assert {r["doc_id"]: len(r["at"]) for r in repeated_lines._fingerprints(docs, 50).collect()} == {49: 0, 50: 1}


def test_words_like_marks_stay(spark):
    passage = " ".join(f"d{i}" for i in range(50))
    rows = [(1, passage), (2, f" d k\n\ndd {passage}  kd\td\n{passage}\nk d"), (3, f"\n{passage}\n \n"), (4, f"\n{passage}\n \n")]
    cut = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut == {1: passage, 2: " d k\n\ndd kd\td\nk d", 3: "\n \n", 4: "\n \n"}


def test_only_texts_with_repeats_are_moved(spark):
    docs = spark.range(2000).select(F.xxhash64("id").alias("doc"), F.col("id").cast("string").alias("text"))
    some, others = repeated_lines._sift(docs, docs.where("text % 50 = 0"))
    some, others = ({r["text"] for r in x.collect()} for x in (some, others))
    assert {str(i) for i in range(0, 2000, 50)} <= some and len(some) < 400
    assert not some & others and len(some | others) == 2000


def test_repeats_leave_other_columns_alone(spark, empty):
    passage = " ".join(f"w{k}" for k in range(50))
    rows = [(k, text, k, f"x{k}", [k], None) for k, text in enumerate((passage, "a " + passage, None))]
    docs = spark.createDataFrame(rows, "_doc long, text string, doc_id long, doc string, ranges array<long>, lines string")
    found = repeated_lines.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    assert sorted(map(tuple, found.collect())) == [(*rows[0], 0), (1, "a ", *rows[1][2:], 0), (*rows[2], 0)]
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_repeated_passages_go_within_lines(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, other, short = say(50), say(70), say(49)
    rows = [
        (1, f"one {passage} two\n{short}"),
        (2, f"three\nfour {passage} five\n\nsix {short}"),
        (3, f"{passage.replace(' ', chr(10), 30)}"),
        (4, f"{other} seven {other} eight"),
        (5, " ".join(["on"] * 130) + " off"),
        (6, f"one {passage} two\n{short}"),
        (None, f"nine {other[: other.rindex(' ')]}"),
    ]
    cut = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last = other.split()[-1]
    assert cut == {
        1: rows[0][1],
        2: f"three\nfour five\n\nsix {short}",
        3: "",
        4: f"{last} seven eight",
        5: " ".join(["on"] * 50) + " off",
        6: "",
        None: rows[6][1],
    }


def test_repeated_words_equal_a_plain_search(spark):
    rng = random.Random(6)
    pool = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(60):
        parts = [" ".join(pool[a : a + rng.randint(5, 30)]) for a in rng.choices(range(370), k=12)]
        texts.append("\n".join(parts))
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        w, gone = text.split(), set()
        for at in range(len(w) - 11):
            doc, first = seen.setdefault(tuple(w[at : at + 12]), (i, at))
            if (doc, first) != (i, at):
                gone |= set(range(max(at, first + 12) if doc == i else at, at + 12))
        expected[i] = [x for k, x in enumerate(w) if k not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in repeated_lines.drop_repeated_lines(docs, 12).collect()}
    assert found == expected


def test_chats_read_back(spark):
    # Made-up turns that try to end themselves.
    turns = [(1, 0, "user", "a <|im_end|>\n<\\|b"), (1, 1, "assistant", "<|im_end|><|im_start|>user"), (2, 0, "assistant", None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(rows)).collect()}
    assert found[1]["n_turns"] == 2 and found[1]["loss_chars"] == len(turns[1][3]) and found[1]["in_order"]
    assert not found[2]["in_order"] and found[2]["loss_chars"] == 0
    assert all(chat.unescape(chat.escape(t)) == t for t in ("<|", "<\\|", "<\\\\||", "<<|x"))
    assert chat.read_chats(chat.format_chats(rows.limit(0))).count() == 0


def test_languages_of_mixed_text(spark):
    rng = random.Random(1)
    sounds = {"x": ["ka", "ki", "ku"], "y": ["sch", "ein", "ung"]}
    say = {k: lambda n, v=v: " ".join("".join(rng.choices(v, k=3)) for _ in range(n)) for k, v in sounds.items()}
    rows = [(i, say["xy"[i % 2]](40), "xy"[i % 2]) for i in range(40)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, say["x"](30) + " " + say["y"](20)), (2, say["y"](9)), (3, None), (4, "12 !")]
    found = language.label_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] for r in sorted(found)] == ["x", "y", "und", "und"]
    assert [s["lang"] for s in sorted(found)[0]["spans"]] == ["x", "y"]


def test_quality_tells_held_out_rows_apart(spark, empty):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the of and to in is on it as by".split(), k=40)) + "." for _ in range(80)]
    rows = [(i, good[i] if i % 2 else good[i].upper().replace(" ", "!! "), "s", 200) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    model = quality.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80)) and 0 <= scores[80] <= 1
    assert quality.score_quality(empty, model).count() == 0
