import random

from streamtables.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, fold, held_out, score_toxicity, toxicity_job


def test_folding_undoes_disguises():
    assert fold("ЅTUР1D") == fold("stupid") == "stupid"
    assert fold("ｔｒａ５ｈ") == "trash"
    assert fold(None) == ""


def test_terms_stems_and_exceptions():
    lexicon = Lexicon({"trash": 2.0, "foul*": 3.0}, frozenset({"trash can"}))
    found = lambda text: [weight for _, _, weight in lexicon.matches(fold(text))]
    assert found("tr4sh and fouled") == [2.0, 3.0]
    assert found("a trash can, trashy unfoul") == []
    assert found("trash cans") == [2.0]
    assert Lexicon({}).score("anything") == Lexicon({}).score(None) < 0.5


def made_rows():
    """Invented prose in which a few made-up insults mark toxic texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    rows = []
    for number in range(400):
        words = [word() for _ in range(rng.randint(5, 200))]
        toxic = number % 4 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgh", "zekwit" + word()]))
        rows.append((number, " ".join(words), int(toxic)))
    return rows


def test_learned_lexicon_separates_held_out_texts(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(n, text) for n, text, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    lexicon = fit_lexicon(docs, labels.where(~held_out()))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs.where(held_out()), lexicon).collect()}
    assert len(scores) > 40
    assert all((score >= 0.5) == bool(rows[n][2]) for n, score in scores.items())
    kept = drop_toxic(docs, lexicon)
    assert kept.schema == docs.schema and kept.count() == 300


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text"), (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    lexicon = fit_lexicon(docs, labels)
    assert len({r["score"] for r in score_toxicity(docs, lexicon).collect()}) == 1
    assert score_toxicity(docs.where("false"), lexicon).collect() == []


def test_held_out_accuracy_on_the_tables(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic is not null")
    rows = toxicity_job(spark, mid_dir).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert len(rows) > 30
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.95 * len(rows)


def test_matches_equal_those_of_trying_every_place():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randint(1, 4)))
    for _ in range(300):
        weights = {word() + rng.choice(["", "*"]): rng.randint(1, 9) / 2 for _ in range(6)}
        phrases = frozenset(f"{word()} {word()}" for _ in range(4))
        text = " ".join(word() for _ in range(rng.randint(0, 12)))
        starts = [at for at in range(len(text)) if text[at] != " " and (at == 0 or text[at - 1] == " ")]
        ends = {at: (text + " ").index(" ", at) for at in range(len(text) + 1)}
        excepted = [(at, at + len(p)) for at in starts for p in phrases if text.startswith(p, at) and ends[at + len(p)] == at + len(p)]
        want = []
        for at in starts:
            whole = text[at : ends[at]]
            fits = [(len(t.rstrip("*")), t[-1] != "*", w) for t, w in weights.items() if t == whole or (t[-1] == "*" and whole.startswith(t[:-1]))]
            if fits:
                length, _, weight = max(fits)
                if not any(a <= at and at + length <= b for a, b in excepted):
                    want.append((at, at + length, weight))
        assert Lexicon(weights, phrases).matches(text) == want
