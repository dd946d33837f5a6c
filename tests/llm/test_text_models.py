"""Fill-in-the-middle texts, phrases and toxicity on made-up rows, against plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tickbars.llm import infill, phrases, toxicity

#: Made up, with odd ones: null, empty, no line end, other line ends, marks inside, repeated rows.
TEXTS = [None, "", "one", "one\ntwo\n", "\n\n\n", "é漢\r\nb\nç", "has <S> inside\nx", "a\n" * 500, "tail\nwithout end", "tail\nwithout end"]


def _want_infill(key, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    parts = ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return "plain", text, len(units), None, None
    if h[3] % 100 < 50:
        return "spm", f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}", len(units), len(parts[0]), len(parts[1])
    return "psm", f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}", len(units), len(parts[0]), len(parts[1])


def test_infill_matches_plain_python_and_restores_every_text(spark):
    rows = [(None if i == 3 else i % 37, TEXTS[i % len(TEXTS)], i) for i in range(120)]
    made = infill.restore_texts(infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n long")))
    found = {r["n"]: r for r in made.collect()}
    for key, text, n in rows:
        assert tuple(found[n]["infill"]) == _want_infill(key, text)
        assert found[n]["restored"] == (text or "")
    assert {r["infill"]["form"] for r in found.values()} == {"plain", "psm", "spm"}
    empty = infill.restore_texts(infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string, infill string")))
    assert empty.columns == ["doc_id", "text", "infill", "restored"] and empty.isEmpty()


def test_texts_stay_plain_at_the_given_rate(spark):
    rows = spark.createDataFrame([(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    forms = Counter(r["infill"]["form"] for r in infill.fill_in_middle(rows, rate=50, suffix_first=0).collect())
    assert set(forms) == {"plain", "psm"} and 120 < forms["plain"] < 280


def _want_phrases(rows, longest, least, covered, top):
    known = defaultdict(Counter)
    total = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                known[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in known.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            longer = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if longer and 100 * max(longer) >= covered * a:
                continue
            score, cut = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest,top", [(3, 2000), (2, 5), (4, 30)])
def test_phrases_match_plain_python(spark, monkeypatch, longest, top):
    monkeypatch.setattr(phrases, "CHUNK", 300)
    made = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "É", "élan", "of", "a", " x"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]
    rows = [(None, None, 0), ("en", "", 0), ("", "the of the of " * 9, 0), ("en", " . , !", 0)]
    for i in range(150):
        text = "".join(words[made.integers(9) ** 2 // 9] + joints[made.integers(9)] for _ in range(made.integers(1, 60)))
        rows.append(([None, "en", "de", "en"][i % 4], text, i))
    rows += rows[-9:]
    table = spark.createDataFrame(rows, "lang string, text string, n long")
    found = phrases.collocations(table, longest=longest, least=4, top=top)
    assert sorted(tuple(r) for r in found.collect()) == _want_phrases([r[:2] for r in rows], longest, 4, 50, top)
    assert phrases.collocations(table.limit(0)).isEmpty()


def test_network_gradients_are_right():
    made = np.random.default_rng(1)
    net = {"notice": (2 * toxicity.HIDDEN,), "out": (2 * toxicity.HIDDEN,), "out_bias": (1,)}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": (toxicity.DIM, 3 * toxicity.HIDDEN), way: (toxicity.HIDDEN, 3 * toxicity.HIDDEN), f"{way}_bias": (3 * toxicity.HIDDEN,)}
    net = {k: made.normal(0, 0.5, s) for k, s in net.items()}
    vectors = np.vstack([made.normal(0, 1, (6, toxicity.DIM)), np.zeros(toxicity.DIM)])
    code = made.integers(0, 6, (5, 9))
    code[0, 4:] = code[1, 8:] = -1
    label = np.array([1, 0, 1, 0, 0])

    def loss():
        score = toxicity._forward(net, vectors, code)[0].astype(float)
        return np.mean(np.logaddexp(0, score) - label * score)

    grad, d_vectors = toxicity._gradients(net, vectors, code, label)
    for values, slopes in [(net[k], g) for k, g in grad.items()] + [(vectors[:-1], d_vectors[:-1])]:
        for at in made.choice(values.size, min(6, values.size), replace=False):
            place, step = np.unravel_index(at, values.shape), 0.02
            before = values[place]
            values[place] = before + step
            more = loss()
            values[place] = before - step
            less = loss()
            values[place] = before
            assert abs((more - less) / (2 * step) - slopes[place]) < 2e-4


def test_insults_are_found_anywhere_in_a_text(spark):
    """Made-up syllables; a text is toxic if it holds one of three made-up insults, plain or with an ending."""
    made = np.random.default_rng(2)
    parts = ["ba", "re", "lo", "mi", "tu", "sen", "dor", "é"]

    def text(toxic, length):
        words = ["".join(made.choice(parts, made.integers(1, 4))) for _ in range(length)]
        if toxic:
            for at in range(int(made.integers(0, min(length, 40))), length, 40):
                words[at] = made.choice(["Zwox", "grumpf", "KLATZ"]) + made.choice(["", "ba", "mi"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0, int(made.integers(5, 300))), i % 4 == 0) for i in range(900)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows] + [(9999, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents.where("doc_id < 700"), labels)
    odd = [(1001, None, 0.0), (1002, "", 0.0), (1003, " 12 ?!", 0.0), (1004, text(False, 20_000), 0.0), (1005, text(True, 20_000), 0.0)]
    tested = spark.createDataFrame([(*r[:2], 0.0) for r in rows[700:]] + odd, "doc_id long, text string, score double")
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(tested, model).collect()}
    right = [(found[i] >= 0.5) == t for i, _, t in rows[700:]]
    assert np.mean(right) > 0.95
    assert found[1001] == found[1002] == found[1003] == model.share < 0.5
    assert found[1004] < 0.5 < found[1005]
    assert toxicity.score_texts(tested.limit(0), model).isEmpty()


def test_labels_of_one_kind_give_every_text_a_low_score(spark):
    documents = spark.createDataFrame([(i, "a b c") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit(documents, known)
        assert all(r["score"] < 0.5 for r in toxicity.score_texts(documents, model).collect())
