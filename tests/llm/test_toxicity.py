"""All insults and threats in these tests are synthetic."""

from __future__ import annotations

import pytest

from quotelake.llm.abuse_grammar import DOUBTFUL, INSULT, AbuseScorer
from quotelake.llm.corpus import read_corpus_table
from quotelake.llm.queries import toxicity_scores
from quotelake.llm.toxicity import ToxicityModel
from quotelake.llm.transducers import Arc, Scorer, Transducer, compose
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, count_rows

LABELS_SCHEMA = "doc_id long, toxic int"
SCORER = AbuseScorer({"blorg*": INSULT, "blorgish*": DOUBTFUL, "zib": DOUBTFUL})


def test_composition_multiplies_weights_and_sums_over_paths():
    substitution_fst = Transducer(
        0, lambda state, symbol: [Arc(0, symbol, 0.5), Arc(0, "b", 0.25)]
    )
    even_parity_fst = Transducer(
        0,
        lambda parity, symbol: [Arc(parity ^ (symbol == "b"), symbol, 2)],
        lambda parity: 1 - parity,
    )
    scorer = Scorer(compose(substitution_fst, even_parity_fst), "ab")
    assert [scorer.weigh(text) for text in ("", "a", "b", "aa", "ab")] == [
        1,
        1,
        0,
        1.25,
        0.75,
    ]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("", 0),
        ("A skilled worker took the path to the idiom.", 0),
        ("idiot", 1),
        ("stupid IDIOT", 2),
        ("You’re an idiot", 3),
        ("you are an id\u200bi\u00adot", 3),
        ("ＩＤＩＯＴ", 1),
        ("cre\u0301tin", 1),
        ("what an idiot you are", 3),
        ("Thank you. The idiot has left.", 1),
        ("you are not an idiot", 0.3),
        ("not clever but stupid", 1),
        ("No, you idiot", 3),
        ("Nobody likes you, loser", 3),
        ("you, sir, are an idiot", 3),
        ("I told you I will kill you", 6),
        ("I think she said you are an idiot", 0.75),
        ("she said: I said you are an idiot", 0.75),
        ("It is not late and that idiot snores", 1),
        ("she called me an idiot", 0.25),
        ("I will kill the process", 0),
        ("I will kill you", 6),
        ("Ich werde dich töten!", 6),
        ("smoking can kill you", 1.5),
        ("I will never kill you", 0.6),
        ('"I will kill you", he said', 1.5),
        ('"I will kill you!" he said', 1.5),
        ('"I will kill you"', 6),
        ("he said that you are not an idiot", 0.075),
        ("blorgs blorgishly zib zibs unblorg", 2),
    ],
)
def test_abuse_score_depends_on_grammatical_context(text, weight):
    assert SCORER.weigh(text) == pytest.approx(weight)


def test_learns_stems_and_ignores_terms_inflated_by_duplicates(spark):
    inflections = ["grumba", "grumbi", "grumbos", "grumbul"]
    clean_texts = [generate_text(seed) for seed in range(300)]
    toxic_texts = [
        f"{generate_text(seed)} {inflections[seed % 4]} {generate_text(-seed, 3)} grumba"
        for seed in range(30)
    ]
    docs = documents(
        spark, clean_texts + toxic_texts + [f"innocent {toxic_texts[0]}"] * 40
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(370)] + [
        (None, 1),
        (1, None),
        (300, 0),
    ]
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(term.startswith("grum") for term in model.terms)
    eval_df = documents(
        spark, ["grumbex kalo grumbette", "innocent innocent", "you are an idiot"]
    )
    assert count_rows(model.drop_toxic(eval_df), "text") == {("innocent innocent",): 1}


def test_held_out_recall_and_precision(spark, large_sample):
    labels_df = read_corpus_table(spark, large_sample, "labels")
    scored_df = (
        toxicity_scores(spark, large_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = count_rows(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    for labels in (
        [],
        [(7, 1), (7, 1)],
        [(1, 1), (2, 0)],
        [(4, 1), (7, 0), (8, 0), (2, 0)],
    ):
        model = ToxicityModel.fit(
            odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        [((score,), count)] = count_rows(model.score(odd_docs), "score").items()
        assert 0 < score < 0.7 and count == len(EDGE_CASE_ROWS)
    assert count_rows(model.drop_toxic(odd_docs)) == count_rows(odd_docs)
    model = ToxicityModel.fit(no_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model == ToxicityModel() and model.drop_toxic(no_docs).collect() == []
