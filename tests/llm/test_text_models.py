"""Learned models on held-out rows, and the counts beside them against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from govlens.llm import language_id, license_notices, quality, queries, toxicity
from tests.llm.conftest import prose


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts in two made-up languages; some hold a word that stands for an insult."""
    pick, rows, labels = random.Random(6), [], []
    for n in range(600):
        text, toxic, good = prose(n, 60), n % 6 == 0, n % 7 != 0
        if n % 2:
            text = re.sub("[aeo]", "ü", text)
        if toxic:
            text = text.replace(" ", f" {pick.choice(['dolt', 'oaf'])} ", 2)
        if not good:
            text = text.replace(" ", "### ")
        rows.append((n, text, "xx" if n % 2 else "yy"))
        labels.append((n, int(good), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_language_of_held_out_texts(labelled, docs, no_docs):
    model = language_id.train_language_model(labelled[0])
    got = language_id.predict_language(labelled[0], model).where("doc_id % 3 = 0").collect()
    assert np.mean([r.lang == r.lang_pred for r in got if _held_out(r.doc_id)]) > 0.97
    odd = {r.doc_id: r for r in language_id.predict_language(docs, model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 21)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values()) and odd[8].lang_pred == "yy"
    assert language_id.train_language_model(no_docs) is None
    assert {r.lang_pred for r in language_id.predict_language(docs, None).collect()} == {"und"}


def test_network_tables_equal_convolution():
    random_ = np.random.default_rng(1)
    windows = random_.integers(0, 256, (5, language_id.WINDOW), np.uint8)
    model = language_id.train_network(windows, np.array([0, 1, 0, 1, 0]), ["a", "b"], epochs=1)
    near = model.embedding[windows]
    pooled = [np.array([[(near[b, s:s + len(k), :, None] * k).sum((0, 1)) for s in range(language_id.WINDOW - len(k) + 1)]
                        for b in range(5)]).max(1) for k in model.kernels]
    logits = np.concatenate(pooled, 1) @ model.dense + model.bias
    expected = logits - np.log(np.exp(logits).sum(1, keepdims=True))
    np.testing.assert_allclose(language_id.network(model)(windows), expected, atol=1e-4)


def test_toxicity_of_held_out_texts(labelled, docs, no_docs):
    model = toxicity.train_toxicity(*labelled)
    truth = {r.doc_id: r.toxic for r in labelled[1].collect()}
    got = [r for r in toxicity.score_toxicity(labelled[0], model).collect() if _held_out(r.doc_id)]
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.97
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    clean = toxicity.drop_toxic(labelled[0], model)
    assert clean.columns == labelled[0].columns
    assert {r.doc_id for r in clean.collect()} == {
        r.doc_id for r in toxicity.score_toxicity(labelled[0], model).where("score < 0.5").collect()}
    nothing = toxicity.train_toxicity(no_docs, labelled[1])
    assert toxicity.drop_toxic(docs, nothing).count() == docs.count()


def test_quality_counts(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality.apply_quality_rules(docs, np.zeros(1 << 16, np.float32)).collect()}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + o for k, w in enumerate(windows) if times[w] > 1 for o in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed, not failed), i
    assert quality.apply_quality_rules(no_docs, np.zeros(1 << 16, np.float32)).count() == 0


def test_quality_ratio_rejects_junk(labelled, no_docs):
    ratio = quality.corpus_ratio(*labelled)
    good = {r.doc_id: r.quality for r in labelled[1].collect()}
    kept = {r.doc_id for r in quality.keep_good(labelled[0], ratio).collect()}
    assert np.mean([(i in kept) == bool(q) for i, q in good.items() if _held_out(i)]) > 0.97
    assert not quality.corpus_ratio(no_docs, labelled[1]).any()


def test_quality_ratio_equals_plain_counts(labelled):
    texts = {r.doc_id: r.text for r in labelled[0].collect()}
    good = {r.doc_id for r in labelled[1].collect() if r.quality == 1 and not _held_out(r.doc_id)}

    def ngrams(text):
        words = text.split()
        return words + list(zip(words, words[1:], strict=False))

    corpus, target = Counter(), Counter()
    for i, text in texts.items():
        corpus.update(ngrams(text))
        target.update(ngrams(text) if i in good else ())
    share = target.total() / corpus.total()
    logs = {g: np.log((target[g] + quality.PRIOR_NGRAMS) / (n * share + quality.PRIOR_NGRAMS)) for g, n in corpus.items()}
    means = {i: np.mean([logs[g] for g in ngrams(t)]) for i, t in texts.items()}
    got = {r.doc_id: r.ratio for r in quality.apply_quality_rules(labelled[0], quality.corpus_ratio(*labelled)).collect()}
    # Some n-grams share a bucket, which moves a mean a little.
    assert np.abs([got[i] - means[i] for i in means]).mean() < 0.005


def test_ftrl_equals_updates_one_by_one():
    pick = np.random.default_rng(8)
    labels = (pick.random(80) < 0.3).astype(float)
    rows = [np.flatnonzero(pick.random(40) < np.where(np.arange(40) < 6, 0.1 + 0.7 * y, 0.2)) for y in labels]
    z, n, penalty = np.zeros(41), np.zeros(41), 0.24 * 80 ** 0.5

    def weight(i):
        if abs(z[i]) <= penalty and i < 40:
            return 0.0
        return (np.sign(z[i]) * penalty - z[i]) / ((1 + n[i] ** 0.5) / 2 + 1)

    order = np.random.default_rng(7)
    for _ in range(6):
        for k in order.permutation(80):
            used = [*rows[k], 40]
            w = [weight(i) for i in used]
            g = (1 / (1 + np.exp(-sum(w))) - labels[k]) * (3 if labels[k] else 1)
            for i, before in zip(used, w, strict=True):
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 2 * before
                n[i] += g * g
    expected = {i: weight(i) for i in range(40) if weight(i)}
    model = toxicity.fit_ftrl(rows, labels, size=40)
    assert 0 < len(expected) < 40 and model.features.tolist() == list(expected)
    np.testing.assert_allclose(model.weights, list(expected.values()), atol=1e-3)
    assert model.bias == pytest.approx(weight(40), abs=1e-3)


def test_toxicity_learns_from_few_labels(labelled):
    few = labelled[1].where("doc_id < 150")
    model = toxicity.train_toxicity(labelled[0], few)
    truth = {r.doc_id: r.toxic for r in labelled[1].collect()}
    scored = [r for r in toxicity.score_toxicity(labelled[0], model).collect() if r.doc_id >= 150]
    assert np.mean([r.predicted for r in scored if truth[r.doc_id]]) > 0.8 > 0.1 > np.mean(
        [r.predicted for r in scored if not truth[r.doc_id]])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_fuzzy_notices_equal_trying_every_span(spark):
    pick, rows = random.Random(12), []
    for n in range(120):
        phrase = list(pick.choice(list(license_notices.NOTICES)))
        for _ in range(pick.randint(0, 5)):  # letters changed, dropped or doubled for the test
            at = pick.randrange(len(phrase))
            phrase[at:at + 1] = pick.choice([[], [pick.choice("abc e")], [phrase[at]] * 2])
        rows.append((n, f"{prose(n, 4)} {''.join(phrase)} {prose(n + 500, 4)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.notices for r in license_notices.find_notices(docs).collect()}
    near = 0
    for i, text in rows:
        words = license_notices.folded(text.encode()).decode().split()
        expected = set()
        for phrase, label in license_notices.NOTICES.items():
            size, numbers = len(phrase.split()), [w for w in phrase.split() if w.isdigit()]
            spans = [words[a:b] for a in range(len(words)) for b in range(a + 1, min(len(words), a + size + 4) + 1)]
            if any([w for w in s if w.isdigit()] == numbers and abs(len(" ".join(s)) - len(phrase)) <= 3
                   and _edits(" ".join(s), phrase) <= min(3, len(phrase) // 10) for s in spans):
                expected.add(label)
        assert {m.label for m in got[i]} == expected, text
        assert all(_edits(m.found, m.phrase) == m.edits for m in got[i])
        near += any(m.edits for m in got[i])
    assert near > 20


def test_license_notices(docs, no_docs):
    got = {r.doc_id: r.notices for r in license_notices.find_notices(docs).collect()}
    assert [(m.label, m.first_word, m.edits) for m in got[17]] == [("mit", 0, 0), ("mit", 4, 0), ("mit", 8, 0)]
    assert [(m.label, m.first_word, m.words, m.edits) for m in got[18]] == [("apache-2", 0, 4, 0), ("mit", 6, 4, 2)]
    assert [m.label for m in got[19]] == ["cc-by-nc"] and not got[1] and not got[8]
    assert license_notices.find_notices(no_docs).count() == 0


def test_notices_agree_with_exact_search(spark, sf_small):
    phrases = {p: license_notices.NOTICES[p] for p in queries.COUNTED_NOTICES}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in queries.document_license_notices(spark, sf_small).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
