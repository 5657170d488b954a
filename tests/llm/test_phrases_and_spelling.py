"""Collocations, spelling variants and license notices against plain versions.  All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm import collocations, licenses, spelling

SCHEMA = "doc_id long, text string, lang string, n string, word string"


@pytest.fixture(scope="module")
def rows():
    """Texts over few words, so that phrases and misspelt words repeat; null, empty, repeated and odd rows."""
    random = np.random.default_rng(8)
    stems = ["granite", "granit", "granites", "Élagage", "élagage", "window", "windows", "widow", "a" * 40, "a" * 41, "de", "Ünder"]
    rows = []
    for i in range(60):
        words = random.choice(stems, 80, p=np.array([9, 1, 2, 3, 3, 9, 2, 1, 2, 1, 6, 3]) / 42)
        gaps = random.choice([" ", "  ", "\t", ", ", ".\n", " | "], 80, p=[0.7, 0.05, 0.05, 0.1, 0.05, 0.05])
        rows.append((i, "".join(w + g for w, g in zip(words, gaps)), [None, "fr", "en"][i % 3], "x", "y"))
    return rows + [(60, None, "fr", "x", "y"), (61, "", "en", "x", "y"), (62, " .,;", None, "x", "y"), (None, "de de de de", "fr", "", ""), rows[0]]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("part_phrases", [1 << 20, 7])
def test_collocations_equal_plain_counting(spark, rows, part_phrases):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    expected = set()
    for lang, found in counts.items():
        for phrase, a in found.items():
            longer = [v for p, v in found.items() if len(p) > len(phrase) and v >= 10 and phrase in (p[:2], p[1:])]
            if len(phrase) < 2 or a < 10 or any(100 * v >= 50 * a for v in longer):
                continue
            score, cut = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            total = sum(v for p, v in found.items() if len(p) == 1)
            expected.add((lang, " ".join(phrase), a, found[phrase[:cut]], found[phrase[cut:]], total, score))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = collocations.find_collocations(docs, part_phrases=part_phrases)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 50
    first = collocations.strongest(got, 3).where("lang = 'fr'").orderBy("rank").collect()
    wanted = sorted((r for r in expected if r[0] == "fr"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
    assert [r["phrase"] for r in first] == [r[1] for r in wanted]


def near(a, b):
    """One inserted, deleted or replaced letter."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def test_spelling_variants_equal_all_pairs(spark, rows):
    random = np.random.default_rng(9)
    made = ["".join(random.choice(list("abcé"), random.integers(6, 9))) for _ in range(400)]
    rows = [*rows, *((100 + i, " ".join([w] * int(random.integers(3, 60))), "en", "", "") for i, w in enumerate(made)),
            (900, "orchard " * 200 + "orchad " * 30 + "orchid " * 5, "en", "", "")]
    counts = Counter(w for r in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", lower(r[1])) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    beside = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for word, others in beside.items():
        top = min(others, key=lambda x: (-counts[x], x), default=None)
        if top and counts[top] >= 5 * counts[word]:
            forms[word] = top

    def root(word):
        return root(forms[word]) if word in forms else word
    expected = {(w, forms.get(w), root(w), n, len(beside[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert root("orchid") == "orchard" != forms["orchid"]


def test_words_of_a_crowded_group_still_meet(spark):
    words = [f"{'abcdefgh'[:i]}x{'abcdefgh'[i:]}" for i in range(9)] + ["abcdefgh", "abcdefghij"]
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = {frozenset((r["word"], r["other"])) for r in spelling.near_words(frame, most_held=3).collect()}
    assert got == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_licenses_by_phrase_and_by_notice(spark):
    filler = "plain words about gardens and rivers " * 30
    notice = ("Redistribution, and use in source or binary forms with/without modification are permitted provided"
              " that these following conditions are met")
    texts = [f"{filler} MIT License. {filler} the mit-license", f"{filler}{notice}. {filler}", "apache", "general public\nlicense",
             "licensed under cc by-nc 4.0", None, "", "license permitted following conditions met " + filler, f"{filler * 3000} mit license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "x"), (3, texts[3], "x")],
                                 "doc_id long, text string, found string")
    rows = licenses.find_licenses(docs).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11 and got[5]["n_words"] == got[6]["n_words"] == 0
    phrases = {k: [(f["label"], f["first"]) for f in r["found"] if f["phrase"]] for k, r in got.items()}
    assert phrases[0] == [("mit", 180), ("mit", 363)] and phrases[3] == phrases[None] == [("gpl", 0)]
    assert phrases[8] == [("mit", 540_000)]
    notices = {k: {f["label"] for f in r["found"] if not f["phrase"]} for k, r in got.items()}
    assert notices[1] == {"bsd"} and notices[4] == {"cc"} and not notices[2] | notices[7]
    passage, length = got[1]["found"][0], len(re.findall(r"\w+", notice))
    assert passage["first"] <= 180 and passage["last"] >= 180 + length - 1 and 0.8 <= passage["share"] < 1
    assert passage["last"] - passage["first"] < 2 * length


def test_every_block_that_holds_a_notice_is_found(spark):
    notice, random = "one two three four five six seven eight nine ten", np.random.default_rng(4)
    words = [*notice.split(), *(f"w{i}" for i in range(12))]
    texts = [" ".join(random.choice(words, random.integers(5, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"] for r in licenses.find_licenses(docs, {}, {"x": [notice]}, 0.7).where("size(found) > 0").collect()}
    blocks = {i: [t.split()[k:k + 20] for k in range(0, len(t.split()), 10)] for i, t in enumerate(texts)}
    assert got == {i for i, own in blocks.items() if any(len(set(b) & set(notice.split())) >= 7 for b in own)}
    assert 0 < len(got) < 300


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.find_collocations(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
