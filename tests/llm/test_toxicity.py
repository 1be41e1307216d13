import random

from civiclens.llm.fuzzy_terms import TermMatcher, edits_allowed
from civiclens.llm.toxicity import TERMS, features, fit_toxicity, held_out, score_toxicity, without_toxic


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_matcher_equals_edit_distance():
    rng = random.Random(0)
    terms = ["abca", "abcab", "bbacc", "caabbccab", "cab*", "aaaaa"]
    matcher = TermMatcher(terms)
    for _ in range(4000):
        word = "".join(rng.choices("abc", k=rng.randrange(0, 11)))
        found = []
        for term in terms:
            letters = term.rstrip("*")
            d = min(edits(word[:n], letters) for n in range(len(word) + 1)) if term != letters else edits(word, letters)
            if d <= edits_allowed(letters):
                found.append((d, term))
        best = min(found, default=None)
        assert matcher[word] == (best and (best[1], best[0])), word


def test_context_tells_quoted_from_said():
    # Insults made up for this test.
    matcher = TermMatcher(TERMS)
    said, quoted = features("you are an idiot", matcher), features('he was called "idiot" by them', matcher)
    assert said[1] > 0 and said[2] == 0 and said[4] > 0
    assert quoted[1] == 0 and quoted[2] > 0
    assert features("such a stupld thing", matcher)[3] > 0
    assert features(None, matcher) == features("", matcher) == [1.0, 0, 0, 0, 0]


def test_real_words_are_no_misspellings(spark):
    # Harmless sentences and insults made up for this test.
    texts = ["the lower crown of the tree", "a laser, closer to the crash", "they were discussing the idiom", "boron was blown and flown away", "you are an idi0t and a l0ser, you clovn"]
    got = [r.score for r in score_toxicity(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")).orderBy("doc_id").collect()]
    assert max(got[:4]) < 0.1 and got[4] > got[0]
    rows = [(i, " ".join([f"word{i}"] * 5 + (["zorgel"] if i % 3 == 0 else ["zorger"])), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id int, text string")
    terms, _, ordinary = fit_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id int, toxic int"))
    assert "zorgel" in " ".join(terms) and "zorger" in ordinary


def test_learns_the_words_of_a_corpus(spark):
    rng = random.Random(1)
    plain = lambda: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, " ".join(plain() + ["zorg" + "".join(rng.choices("abc", k=3))] * (2 * toxic) + plain()), int(toxic), 5))
    rows += [(1000, None, None, 5), (1001, "", 0, 5)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(i, x) for i, _, x, _ in rows], "doc_id int, toxic int")
    terms, model, ordinary = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    assert "zorg*" in terms
    got = {r.doc_id: r.score for r in score_toxicity(docs, terms, model, ordinary).collect()}
    assert len(got) == len(rows) and all((got[i] >= 0.5) == bool(x) for i, _, x, _ in rows)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 150
    assert fit_toxicity(docs, labels.limit(0))[0] == sorted(TERMS)
    assert without_toxic(docs.limit(0), labels).count() == 0
